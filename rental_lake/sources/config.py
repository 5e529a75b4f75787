"""Market and event configuration, maintained manually and at most a few hundred rows."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    size,
    when,
)

from rental_lake.sources.dataset import create_dataframe
from rental_lake.sources.tables import TABLES

ALL_MARKETS = "all"
DEFAULT_ZOOM = 12

# Default operating costs for markets with none configured. Percentages are fractions of revenue.
DEFAULT_COSTS = {
    "platform_fee_pct": 0.15,
    "cleaning_mo": 0.0,
    "utilities_mo": 0.0,
    "maintenance_pct": 0.05,
}

_REQUIRED_FIELDS = {
    "markets": ("market_id", "name", "regulation"),
    "demand_events": ("event_id",),
}

# Maps each config section to its target table and its field-to-column name mapping.
_CONFIG_SECTIONS = {
    "markets": ("markets", {"id": "market_id"}),
    "events": (
        "demand_events",
        {"id": "event_id", "start": "start_date", "end": "end_date"},
    ),
}


class ConfigurationError(ValueError):
    """Raised when the configuration is missing a required field or contains a duplicate ID."""


def read_configuration(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read tables from a JSON or YAML file with a ``markets`` list, an ``events`` list, or both."""
    config = _load_config_file(Path(path))
    tables = {}
    for section, (table_name, column_mapping) in _CONFIG_SECTIONS.items():
        if section in config:
            rows = [
                _entry_to_row(entry, column_mapping) for entry in config[section] or []
            ]
            tables[table_name] = create_dataframe(spark, rows, TABLES[table_name].ddl)
    return tables


def validate_configuration(table_name: str, df: DataFrame) -> None:
    """Raise ``ConfigurationError`` if a required field is null or an ID is duplicated."""
    (key,) = TABLES[table_name].key
    violation_counts = df.agg(
        *(
            count_if(col(c).isNull()).alias(f"without {c}")
            for c in _REQUIRED_FIELDS[table_name]
        ),
        (F.count(key) - size(collect_set(key))).alias(f"with a repeated {key}"),
    ).first()
    errors = [
        f"{count} {label}"
        for label, count in violation_counts.asDict().items()
        if count
    ]
    if errors:
        raise ConfigurationError(f"Bad rows in {table_name}: {', '.join(errors)}")


def build_default_costs(markets: DataFrame) -> DataFrame:
    return markets.select(
        "market_id", *(lit(v).alias(c) for c, v in DEFAULT_COSTS.items())
    )


def expand_events_by_market(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Explode events into one row per event and target market.

    An event targets every market if its ``markets`` list is null, empty or exactly ``["all"]``.
    Any other list is used as given, including unknown IDs.
    """
    target_ids = col("markets")
    targets_all = (
        target_ids.isNull()
        | (size(target_ids) == 0)
        | (target_ids == lit([ALL_MARKETS]))
    )
    all_market_ids = markets.agg(collect_list("market_id")).scalar()
    return (
        events.withColumn(
            "markets", when(targets_all, all_market_ids).otherwise(target_ids)
        )
        .withColumn("market_id", explode(array_distinct(array_compact("markets"))))
        .select(TABLES["market_events"].columns)
    )


def _load_config_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ConfigurationError(
            f"Reading {path} needs PyYAML; JSON works without"
        ) from error
    return yaml.safe_load(text) or {}


def _entry_to_row(entry: dict, column_mapping: dict[str, str]) -> dict:
    row = {column_mapping.get(field, field): value for field, value in entry.items()}
    dates = {
        c: date.fromisoformat(str(row[c]))
        for c in ("start_date", "end_date")
        if row.get(c)
    }
    return row | dates
