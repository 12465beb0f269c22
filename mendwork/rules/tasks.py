"""Business rules for tasks. `prefix` is prepended to column names, as in the task detail view."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwork.functions import ColumnOrName
from mendwork.functions.logic import first_match
from mendwork.functions.text import (
    ascii_upper,
    concat_lenient,
    concat_strict,
    is_non_blank,
)
from mendwork.functions.times import add_days
from mendwork.rules.status import Rule, Status

STATUS_COLUMNS = ("texto_status_sistema", "texto_status_usuario")

# Status rules by stage label; the first matching rule applies.
STAGES = {
    "7 - SSUC": Rule(["SSUC"]),
    "6 - ELIMINADA": Rule(any_of=["CANC", "ELIM"]),
    "5 - QUITADA/ENCERADA": Rule(["MSUC"]),
    "4 - MEDE - AG. QUITAR/ENCERRAR": Rule(["MEDE"]),
    "4 - ORDEM GERADA": Rule(["RECB"], with_order=True),
    "3 - TRIADA/GERAR ORDEM": Rule(["RECB"], with_order=False),
    "1 - RTI NOVA - AGUARD APROV PH": Rule(any_of=["INIT", "CTEC"]),
    "2 - APROV PH/AGUARD LIB DA OP": Rule(["PH"]),
}
UNCLASSIFIED = "Verificar"

# Codes that withdraw a task. If both status columns are non-null, exactly one backlog rule matches.
WITHDRAWN_CODES = ("CANC", "ELIM", "MREL")
PENDING = Rule(none_of=[*WITHDRAWN_CODES, "MSUC"])
SETTLED = Rule(["MSUC"], none_of=WITHDRAWN_CODES)
CANCELLED = Rule(any_of=WITHDRAWN_CODES)

# Days from approval to the deadline, by priority letter, most urgent first.
DAYS_ALLOWED = {"A": 0, "B": 90, "C": 360, "D": 720}


def task_status(prefix: str = "", ignore_case: bool = False) -> Status:
    """Build a task's status. A blank order number means no order; null means unknown."""
    text = concat_strict(*(prefix + name for name in STATUS_COLUMNS), separator=" ")
    return Status(text, is_non_blank(f"{prefix}numero_ordem_manuntecao"), ignore_case)


def task_stage(status: Status) -> Column:
    """Return the task's lifecycle stage, from creation to acceptance."""
    return status.label(STAGES, UNCLASSIFIED)


def task_backlog_flags(status: Status) -> dict[str, Column]:
    """Return the pending, settled and cancelled flags; all are 0 if either status is null."""
    return status.flags({"pend": PENDING, "quit": SETTLED, "canc": CANCELLED})


def task_priority(prefix: str = "") -> Column:
    """Return the most urgent priority letter in the task's code, or null if there is none."""
    code = F.col(f"{prefix}codigo_code_medida")
    return first_match((code.contains(letter), letter) for letter in DAYS_ALLOWED)


def task_due_date(
    approved_at: ColumnOrName,
    prefix: str = "",
    ignore_case: bool = False,
    days_allowed: Mapping[str, int] = DAYS_ALLOWED,
) -> Column:
    """Add the priority's allowed days to the approval timestamp; null for an unknown priority."""
    code = F.col(f"{prefix}codigo_code_medida")
    code = ascii_upper(code) if ignore_case else code
    days = first_match(
        (code.contains(letter), days) for letter, days in days_allowed.items()
    )
    return add_days(approved_at, days)


def task_closed_at(milestone_prefix: str = "") -> Column:
    """Coalesce the acceptance, cancellation and deletion times in that order, not by recency."""
    return F.coalesce(*(milestone_prefix + name for name in ("msuc", "canc", "elim")))


def task_identifier(prefix: str = "") -> Column:
    """Build the display ID from the notification, part and task numbers, e.g. '1000-2-3'."""
    return concat_lenient(
        f"{prefix}numero_nota",
        F.trim(f"{prefix}numero_interno_parte"),
        f"{prefix}numero_medida",
        separator="-",
    )


def task_description(text_line: ColumnOrName, prefix: str = "") -> Column:
    """Concatenate the task's short text with one line of its long text."""
    return concat_lenient(
        F.lit("Med:"),
        F.trim(f"{prefix}texto_breve_medida"),
        F.trim(text_line),
        separator=" ",
    )


def task_labels(prefix: str = "") -> dict[str, Column]:
    """Build the responsible party and display status labels; never null, unlike `task_status`."""
    return {
        "cod_resp": concat_lenient(
            f"{prefix}codigo_parceiro_responsavel",
            f"{prefix}codigo_centro_sap_localizacao",
            separator="-",
        ),
        "status": concat_lenient(
            *(prefix + name for name in STATUS_COLUMNS), separator=" "
        ),
    }
