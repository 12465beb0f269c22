"""Brute-force reference implementations of the corpus jobs, operating on (id, text) pairs."""

import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def _sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def quality_measures(docs):
    for doc_id, text in docs:
        words = re.findall(WORD_PATTERN, text or "")
        lines = [
            line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)
        ]
        ngrams = _sliding_windows(words, 8)
        counts = Counter(ngrams)
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        repeated = {start + offset for start in starts for offset in range(8)}
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        chars = sum(map(len, words))
        dup_lines = len(lines) - len(set(lines))
        yield doc_id, len(words), chars, symbols, dup_lines, len(repeated), failed


def contamination(docs, benchmark_items, ngram_size=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    ngram_index = {}
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in _sliding_windows(words, min(ngram_size, len(words))):
                ngram_index.setdefault(ngram, set()).add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start, ngram in enumerate(_sliding_windows(words, width)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, contaminated


def simhash(text):
    words = re.findall(WORD_PATTERN, _lower(text))
    shingles = _sliding_windows(words, min(4, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(hashes)] for column in bits), 2
    )


def hamming_components(values, max_distance):
    """Yield connected components, linking values within a Hamming distance of `max_distance`."""
    unvisited = set(values)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            adjacent = {
                other
                for other in unvisited
                if (other ^ node).bit_count() <= max_distance
            }
            unvisited -= adjacent
            component.extend(adjacent)
        yield set(component)


def simhash_groups(docs):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    for component in hamming_components((value for _, value in fingerprints), 4):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, f"{value:016x}", min_id) for doc_id, value in members)


def removed_offsets(docs, window=50):
    """Yield each document's ID, bytes, and offsets covered by passages from earlier documents."""
    texts = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen = {}
    for rank, text in sorted(texts):
        for start in range(len(text) - window + 1):
            first_seen.setdefault(text[start : start + window], rank)
    for (doc_id, _), (rank, text) in zip(docs, texts):
        removed = set()
        for start in range(len(text) - window + 1):
            if first_seen[text[start : start + window]] < rank:
                removed.update(range(start, start + window))
        yield doc_id, text, removed


def passage_removals(docs):
    for doc_id, text, removed in removed_offsets(docs):
        deduplicated = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )
        span_count = sum(offset - 1 not in removed for offset in removed)
        yield doc_id, len(text), len(removed), span_count, sha256(
            deduplicated
        ).hexdigest()


def _passes_luhn(span):
    digits = [int(digit) for digit in re.findall("[0-9]", span)][::-1]
    doubled = [
        digit * 2 - 9 * (digit > 4) if n % 2 else digit
        for n, digit in enumerate(digits)
    ]
    return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0


SECRET_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}

PII_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda match: _passes_luhn(match[0])),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(re.findall("[0-9]", match[0])) <= 15,
    ),
}


def span_counts(docs, kinds):
    for doc_id, text in docs:
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(kinds.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        )
        counts = Counter(rank for _, rank, _ in matches)
        digest = sha256(",".join(span for _, _, span in matches).encode()).hexdigest()
        yield doc_id, *(counts[rank] for rank in range(len(kinds))), digest


def archive_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    max_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        digest = b32encode(sha1(payload).digest()).decode()
        role = (
            ("response", None)
            if page_id == max_ids[payload]
            else ("revisit", max_ids[payload])
        )
        yield page_id, len(payload), digest, *role
