"""Business rules for work orders and their operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match
from mendwork.functions.numbers import nan_to_null
from mendwork.functions.text import ascii_upper, concat_strict, is_blank
from mendwork.rules.status import Rule, Status

STATUS_COLUMNS = ("status_sistema_ordem", "status_usuario_ordem")

WITHDRAWN = Rule(any_of=["NEXE", "MREL", "EXCL", "SCAN", "ELIM"])

# Status rules by stage label; the first matching rule applies. Codes are padded to four
# characters, hence the two spaces after LIB.
ARCHIVED = "0 - Arquivamento SAP"
STAGES = {
    "1 - Ordem Aberta": Rule(["ABER"]),
    "4 - Ordem Conf.Final": Rule(["LIB  CONF"]),
    "3 - Ordem Conf.Parcial": Rule(["LIB  CNPA"]),
    "2 - Ordem Liberada": Rule(["LIB"]),
    "6 - Ordem Eliminada/ Não Executada": WITHDRAWN,
    "5 - Ordem Encerrada tecnicamente": Rule(["ENTE"]),
    "6 - Ordem Comercialmente": Rule(["ENCE"]),
}
UNCLASSIFIED = "Verificar"

# Status rules by flag column. The flags are not mutually exclusive.
LIFECYCLE_FLAGS = {
    "aber": Rule(["ABER"], with_order=True),
    "lib": Rule(["LIB"], none_of=["CNPA", "CONF"], with_order=True),
    "lib_cnpa": Rule(["LIB", "CNPA"], with_order=True),
    "lib_conf": Rule(["LIB", "CONF"], with_order=True),
    "ente": Rule(["ENTE"], with_order=True),
    "ence": Rule(["ENCE"], with_order=True),
}

MINUTES_PER_UNIT = {"MIN": 1, "H": 60, "D": 24 * 60}


def order_status(ignore_case: bool = False) -> Status:
    """Build a work order's status. No lifecycle flag is set if the order number is null."""
    text = concat_strict(*STATUS_COLUMNS, separator=" ")
    return Status(text, F.col("ordem").isNotNull(), ignore_case)


def order_stage(status: Status) -> Column:
    """Return the order's lifecycle stage.

    Archiving clears both status columns; a null in either one is also treated as archived.
    """
    return F.when(is_blank(status.text), ARCHIVED).otherwise(
        status.label(STAGES, UNCLASSIFIED)
    )


def order_labels() -> dict[str, Column]:
    """Build the planner and display status labels; each is null if any of its inputs is."""
    return {
        "cod_resp": concat_strict("gpm_ordem", "centro_planejamento", separator=" "),
        "status_ordem": order_status().text,
    }


def operation_hours() -> Column:
    """Convert an operation's duration to hours; null for a missing duration or an unknown unit."""
    unit = ascii_upper(F.trim("unidade_duracao"))
    minutes = first_match(
        (unit == name, factor) for name, factor in MINUTES_PER_UNIT.items()
    )
    return nan_to_null("duracao") * minutes / 60
