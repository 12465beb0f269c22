"""Synthetic tables sampled from small pools, so ties, nulls and boundary values occur often."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from mendwork import schemas
from mendwork.loads.definitions import LOADS
from tests.support import write_tables

MARK = datetime(2024, 1, 15, 6)
TICK = timedelta(microseconds=1)

# Report boundaries, the high-water mark, and a timestamp in New York's daylight saving gap.
_ANCHORS = [
    datetime(2021, 7, 1),
    MARK,
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
]
_SPANS = [timedelta(hours=hours) for hours in (0, 0, 0.25, 6, 24, 168, -720, -90 * 24)]
TIMES = [
    ts + span + n * TICK for ts in _ANCHORS for span in _SPANS for n in (-1, 0, 0, 1)
]
TIMES += [datetime(1900, 1, 1), datetime(2099, 12, 31)] * 2

TEXTS = [
    "",
    " ",
    "Null",
    "NULL",
    " a ",
    "b\u00a0",
    "\td'água",
    'x,"y"\\',
    "l1\nl2",
    "c\r\nd",
]
# These two characters sort differently by code point than by UTF-16 code unit.
TEXTS += ["\N{WRENCH}", "\N{HALFWIDTH WHITE CIRCLE}"]
WORDS = [
    "CORROSÃO;",
    "corrosa\N{COMBINING TILDE}o",
    "trinca",
    "trincado",
    "Vazamento.",
    "bomba",
]
WORDS += ["na", "proa", "nº", "b-12", "Øleo"]

PATHS = [
    "900000.1000.A",
    "900000.1000.A ",
    "900000.1000.A.01",
    "900000..1000.",
    "900001.20",
]
PATHS += ["900023", "900024.1000.B", " 900000.1000", "9000", "", ".", "A/B=%*.1"]
PATHS += [f"90000{n % 3}.3000.K{n}" for n in range(12)]
ORDERS = ["", "  ", "O1 ", *(f"O{n}" for n in range(60))]
EQUIPMENT = ["", " ", "Null", "E1 ", *(f"E{n}" for n in range(25))]
OBJECTS = ["", " ", *(f"T{n}" for n in range(60))]
OBJECTS += [
    fmt.format(n)
    for fmt in ("T{} ", "T {}", " T{}", "t{}", "T{}\u00a0")
    for n in "1234"
]
HISTORY_CODES = ["PH", "PH", "PH  ", "ph", "MSUC", "MSUC ", "ELIM", "CANC"]
HISTORY_CODES += ["INIT", "APHS", " PH", ""]

TASK_CODES = (
    "SSUC CANC ELIM MREL MSUC MEDE RECB RECB RECB INIT CTEC PH PH APHS ph XXXX".split()
)
NOTIFICATION_CODES = (
    "MREL MSEN MSPR MSPR MSPR MSPR MSPN MSDI TRIA RETRIA SUSP SUSP IMED PRIA IMPD "
    "LUCA LUPA PPRO SUMS CNTN CONT CNTS CNTA mspr"
).split()
ORDER_CODES = (
    "ABER LIB LIB NLIB CONF CNPA NEXE MREL EXCL SCAN ELIM ENTE ENCE lib XXXX".split()
)


def write_edge_case_tables(
    data_dir: Path, seed: int, with_watermarks: bool = True
) -> str:
    """Write edge-case tables that satisfy only the notification and task key constraints."""
    rng = random.Random(seed)

    def make_phrases(
        vocabulary: list[str], max_words: int, count: int = 60
    ) -> list[str]:
        return [
            rng.choice([" ", "  "]).join(
                rng.sample(vocabulary, rng.randint(0, max_words))
            )
            for _ in range(count)
        ]

    pools = {
        schemas.TEXT: TEXTS,
        schemas.TIME: TIMES,
        schemas.LONG: [-1, 0, 1, 1, 2, 3, 5, 1024, 65_536, 10**12],
        schemas.DOUBLE: [
            float("nan"),
            float("inf"),
            -2.0,
            -0.0,
            0.0,
            *[0.5, 3.0, 8.0, 40.0] * 3,
        ],
        "tipo_nota": [*["ZR"] * 7, "Z1", "Z2", "ZR ", "zr", ""],
        "tipo_intervencao": [
            "CORRETIVA",
            "CORRETIVA",
            "CORRETIVA",
            "corretiva",
            "MELHORIA",
        ],
        "numero_nota": [f"N{n}" for n in range(0, 260, 4)],
        "codigo_code_medida": ["A", "A", "B", "C", "D", "BA", "C2", "X", "a", ""],
        "hiso_tx_breve_status": HISTORY_CODES,
        "hiso_cd_status_objeto": ["I1", "I1 ", "E2", ""],
        "hiso_in_status_inativo": [None, None, None, "X", "", " ", "\t"],
        "unidade_duracao": ["H", " h ", "MIN", "min", "D", "S"],
        "equi_an_construcao": [
            "2004",
            " 1999 ",
            "2004.0",
            "0000",
            "Null",
            "",
            "2004\n",
            "٢٠٠٤",
        ],
        "equi_dt_inicio_operacao": [
            "2012-02-29",
            "2011-02-30",
            "1582-10-10",
            "2011-2-3",
            " Null ",
        ],
        "equipamento": EQUIPMENT[:8],
    }
    for columns, pool in [
        (["ordem", "numero_ordem_manuntecao"], ORDERS),
        (["local_instalacao", "loin_nm_local_instalacao"], PATHS),
        (["equi_cd_equipamento", "equi_cd_superior"], EQUIPMENT),
        (
            ["hiso_cd_objeto", "telo_cd_objeto"],
            [*rng.sample(OBJECTS, 72), *["T1"] * 20, "lost"],
        ),
        (
            ["texto_breve", "texto_breve_medida", "telo_tx_linha"],
            make_phrases(WORDS, 10) + TEXTS,
        ),
        (["texto_status_sistema", "texto_status_usuario"], make_phrases(TASK_CODES, 2)),
        (["status_sistema", "status_usuario"], make_phrases(NOTIFICATION_CODES, 3)),
        (
            ["status_sistema_ordem", "status_usuario_ordem"],
            make_phrases(ORDER_CODES, 2),
        ),
    ]:
        pools.update(dict.fromkeys(columns, pool))

    def make_rows(name: str, count: int) -> list[dict]:
        return [
            {
                field.name: rng.choice(pools.get(field.name) or pools[field.dataType])
                for field in schemas.TABLES[name]
                if rng.random() > 0.1
            }
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_tied_rows(name: str, count: int, *tie_cols: str) -> list[dict]:
        rows = make_rows(name, count)
        ties = zip(make_rows(name, count // 2), rows)
        return add_duplicates(
            rows + [new | {c: old.get(c) for c in tie_cols} for new, old in ties]
        )

    history = make_tied_rows(
        "status_history", 900, "hiso_cd_objeto", "hiso_dt_modificacao_status"
    )
    watermarks = [MARK - timedelta(days=9), None, MARK] if with_watermarks else [None]
    return write_tables(
        data_dir,
        notifications=[
            row | {"nota": f"N{n}"}
            for n, row in enumerate(make_rows("notifications", 240))
        ],
        tasks=add_duplicates(
            [
                {"numero_nota": "N0"} | row | {"numero_objeto": key}
                for key, row in zip(OBJECTS, make_rows("tasks", len(OBJECTS)))
            ]
        ),
        status_history=history,
        history_target=add_duplicates(rng.sample(history, 600)),
        task_text=make_tied_rows(
            "task_text", 150, "telo_cd_objeto", "telo_df_atualizacao_ods"
        ),
        work_orders=make_tied_rows(
            "work_orders", 70, "ordem", "data_hora_atualizacao_ods"
        ),
        order_operations=add_duplicates(make_rows("order_operations", 150)),
        equipment_source=make_tied_rows(
            "equipment_source", 50, "equi_cd_equipamento", "equi_df_atualizacao_ods"
        ),
        equipment_target=add_duplicates(make_rows("equipment_target", 25)),
        location_source=make_tied_rows(
            "location_source", 40, "loin_nm_local_instalacao", "loin_df_atualizacao_ods"
        ),
        location_target=add_duplicates(make_rows("location_target", 20)),
        sync_control=[
            {"nome_tabela": name, "ultima_atualizacao": watermark}
            for name in [None, "OTHER", *(load.name for load in LOADS)]
            for watermark in watermarks
        ],
    )
