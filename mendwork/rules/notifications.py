"""Business rules for notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwork.functions.logic import flag
from mendwork.functions.text import concat_strict, is_non_blank
from mendwork.rules.status import Rule, Status

STATUS_COLUMNS = ("status_sistema", "status_usuario")

# The notification type reported by task, and the intervention type that indicates a breakdown.
TASK_TYPE = "ZR"
BREAKDOWN = "CORRETIVA"

# Status rules by stage label; the first matching rule applies.
STAGES = {
    "6 - ELIMINADA": Rule(["MREL"]),
    "5 - QUITADA/ENCERRADA": Rule(["MSEN"]),
    "4 - ORDEM GERADA": Rule(["MSPR"], with_order=True),
    "1 - AVALIAR/TRIAR NOTA": Rule(["MSPR"], none_of=["TRIA", "SUSP"]),
    "2 - SUSPENSA": Rule(["MSPR", "SUSP"]),
    "3 - TRIADA/GERAR ORDEM": Rule(["MSPR"]),
    "0 - AGUARD.LIB/APROV": Rule(any_of=["MSPN", "MSDI"]),
}
UNCLASSIFIED = "VERIFICAR"

ENDED = Rule(any_of=["MREL", "MSEN"])
URGENT = Rule(any_of=["IMED", "PRIA"])
NEEDS_SHUTDOWN = Rule(any_of=["LUCA", "LUPA", "PPRO", "SUMS"])

# Status rules by flag column. Inconsistency flags mark contradictory combinations of triage,
# suspension and work order presence.
PRIORITY_FLAGS = {"imed_pria": URGENT, "impd": Rule(["IMPD"])}
SUSPENDED_FLAG = {"susp": Rule(["MSPR", "SUSP"], none_of=["TRIA"], with_order=False)}
INCONSISTENCY_FLAGS = {
    "inc1": Rule(["MSPR", "TRIA", "SUSP"], with_order=False),
    "inc2": Rule(["MSPR"], none_of=["TRIA", "SUSP"], with_order=True),
    "inc3": Rule(["MSPR", "SUSP"], none_of=["TRIA"], with_order=True),
}
SHUTDOWN_FLAG = {"parada_ums": NEEDS_SHUTDOWN}
WATCH_FLAGS = PRIORITY_FLAGS | SUSPENDED_FLAG | INCONSISTENCY_FLAGS | SHUTDOWN_FLAG

# Status rules by contingency label; the first matching rule applies.
CONTINGENCIES = {
    "Contingenciamento Não Necessário": Rule(["CNTN"]),
    "Contingenciado/Análise Cont": Rule(["CONT"]),
    "Contingenciamento Necessário": Rule(["CNTS"]),
    "Avaliar Nec. Contingenciamento": Rule(["CNTA"]),
}


def is_reported_by_task(task_type: str = TASK_TYPE) -> Column:
    """Return whether the notification is reported at task level.

    A null type yields null, so the row is excluded by both this predicate and its negation.
    """
    return F.col("tipo_nota") == task_type


def is_breakdown() -> Column:
    """Return whether the notification is a breakdown with a creation date and an equipment ID."""
    return (
        (F.col("tipo_intervencao") == BREAKDOWN)
        & F.col("data_criacao").isNotNull()
        & is_non_blank("equipamento")
    )


def notification_status(ignore_case: bool = False) -> Status:
    """Build a notification's status. Any non-null order number counts as an order, even ''."""
    text = concat_strict(*STATUS_COLUMNS, separator=" ")
    return Status(text, F.col("ordem").isNotNull(), ignore_case)


def notification_stage(status: Status) -> Column:
    """Return the notification's lifecycle stage, from approval to closure."""
    return status.label(STAGES, UNCLASSIFIED)


def notification_contingency(status: Status) -> Column:
    """Return the contingency review outcome, or null if there is none."""
    return status.label(CONTINGENCIES)


def notification_closed_at() -> Column:
    """Return the closing timestamp, falling back to the last modification, regardless of status."""
    return F.coalesce("data_encerramento", "data_ultima_modificacao")


def notification_backlog_flags(status: Status) -> dict[str, Column]:
    """Flag as pending with no closing timestamp, else cancelled if ENDED matches, else settled."""
    closed = notification_closed_at().isNotNull()
    ended = status.meets(ENDED)
    return {
        "pend": flag(~closed),
        "quit": flag(closed & ~ended),
        "canc": flag(closed & ended),
    }


def notification_labels() -> dict[str, Column]:
    """Build the description and responsible party labels; each is null if any of its inputs is."""
    return {
        "descricao": concat_strict(F.lit("Nota:"), "texto_breve", separator=" "),
        "cod_resp": concat_strict("gpm_nota", "centro_planejamento", separator="-"),
        "cod_ct_resp": concat_strict(
            "ct_responsavel", "centro_planejamento", separator="-"
        ),
    }
