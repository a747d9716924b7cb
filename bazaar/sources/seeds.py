"""Small fixed lookups that ship with the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Order status lookup: status, Portuguese label, and whether the status is final.
ORDER_STATUS_LABELS = [
    ("delivered", "Entregue", True),
    ("shipped", "Em transporte", False),
    ("processing", "Em processamento", False),
    ("canceled", "Cancelado", True),
    ("invoiced", "Faturado", False),
    ("approved", "Aprovado", False),
    ("created", "Criado", False),
    ("unavailable", "Indisponível", True),
]

ORDER_STATUS_SCHEMA = "order_status string, status_label string, is_final boolean"


def order_status_labels(spark: SparkSession) -> DataFrame:
    """The eight-row status lookup as a DataFrame (small and fixed, safe to broadcast)."""
    return spark.createDataFrame(ORDER_STATUS_LABELS, ORDER_STATUS_SCHEMA)


def accepted_statuses() -> list[str]:
    return [status for status, _, _ in ORDER_STATUS_LABELS]


def open_statuses() -> list[str]:
    return [status for status, _, final in ORDER_STATUS_LABELS if not final]


def final_statuses() -> list[str]:
    return [status for status, _, final in ORDER_STATUS_LABELS if final]
