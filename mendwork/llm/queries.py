"""Jobs that run each corpus operator on a data directory with production settings.

The directory contains `documents` (doc_id, text, source), `benchmark` (item_id, text), `labels`
(doc_id, quality) and `pages` (page_id, url, html). Reports replace long values with digests so
that runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.llm import classifier, mixing, quality_rules
from mendwork.llm.decontamination import find_contamination
from mendwork.llm.personal_data import find_personal_data
from mendwork.llm.repeated_passages import remove_repeated_passages
from mendwork.llm.secret_scan import find_secrets
from mendwork.llm.sharding import assign_shards
from mendwork.llm.simhash import group_near_duplicates
from mendwork.llm.spans import format_spans
from mendwork.llm.warc_reader import read_warc, resolve_revisits
from mendwork.llm.warc_writer import write_warc
from mendwork.operators.columns import project
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import create_scratch_folder

_HELD_OUT_ONE_IN = 5


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, failed rules and whether it passes the current policy."""
    metrics_df = quality_rules.build_quality_metrics(
        read_table(spark, data_dir, "documents")
    )
    evaluated_df = quality_rules.apply_policy(metrics_df).withColumn(
        "base_failed", quality_rules.BASE_POLICY.rejects()
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each rule from each policy."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.compute_ablations(quality_rules.build_quality_metrics(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words and summarize the matched items."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return project(
        report,
        doc_id="doc_id",
        n_words="n_words",
        n_hit="n_hit",
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(items, 256),
        contaminated="contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per document, with counts for the three most common kinds."""
    spans_df = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, ("assign", "access", "hex")).drop("found")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch storage as WARC, read them back and report each page's record."""
    folder = create_scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return project(
        resolve_revisits(read_warc(spark, folder, with_payload=False)),
        page_id="page_id",
        payload_bytes="payload_bytes",
        payload_digest="payload_digest",
        record_type="record_type",
        refers_to="original_page_id",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = classifier.fit_quality_model(docs, training_labels(spark, data_dir))
    scored = project(
        docs, doc_id="doc_id", held_out=_is_held_out(), score=model.score(docs.text)
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= classifier.THRESHOLD).cast("int")
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return project(
        remove_repeated_passages(read_table(spark, data_dir, "documents")),
        doc_id="doc_id",
        n_bytes="n_bytes",
        n_removed=F.col("n_bytes") - F.length("kept"),
        n_spans=F.size("removed").cast("long"),
        kept_sha256=F.sha2("kept", 256),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count along with its source's size and target."""
    doc_stats = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    copies_df = mixing.count_copies(doc_stats, mixing.plan_mixes(doc_stats))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document, with counts by kind and the highest score."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    report = _build_span_report(spans_df, ("email", "ip", "card", "phone"))
    return report.withColumn("top_score", F.array_max("found.score")).drop("found")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % _HELD_OUT_ONE_IN).eqNullSafe(0)


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return project(
        spans_df,
        doc_id="doc_id",
        **{f"n_{kind}": F.size(filter_spans(kind)).cast("long") for kind in base_kinds},
        base_sha256=F.sha2(format_spans(filter_spans(*base_kinds)), 256),
        spans=format_spans(F.col("spans")),
        found="spans",
    )
