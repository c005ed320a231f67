"""Jobs that ingest CSV exports into typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, when

from spendscape.operators.cleaning import is_complete, row_count_aggregates
from spendscape.operators.export_checks import validate_lines
from spendscape.schema import HOLDER_COLUMNS
from spendscape.session import cached
from spendscape.sources.exports import read_export, read_inferred
from spendscape.sources.workspace import Workspace


@dataclass(frozen=True)
class Quarantine:
    """The accepted and rejected rows of a validated export."""

    accepted: DataFrame
    rejected: DataFrame


def load_export(
    csv_path: str, workspace: Workspace, by_name: bool = False
) -> DataFrame:
    """Write every exported data line, including malformed ones, to the typed table ``holders``."""
    return workspace.publish("holders", read_export(workspace.spark, csv_path, by_name))


def read_holders(
    csv_path: str,
    workspace: Workspace,
    infer_schema: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Read the holder columns from a CSV path, or all columns if ``infer_schema`` is set."""
    if infer_schema:
        return read_inferred(workspace.spark, csv_path)
    return read_export(workspace.spark, csv_path, by_name).select(*HOLDER_COLUMNS)


def store_complete_rows(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write rows with no missing values to ``complete_holders`` and report ``row_counts``.

    Downstream steps read the stored table, so a CSV input is parsed only once.
    """
    is_complete_row = is_complete(df)
    observation = Observation()
    observed_df = df.observe(observation, *row_count_aggregates(is_complete_row))
    published_df = workspace.publish(
        "complete_holders", observed_df.filter(is_complete_row)
    )
    workspace.report("row_counts", observation.get)
    return published_df


def load_complete_rows(
    csv_path: str,
    workspace: Workspace,
    infer_schema: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Read holders from a CSV path and store the complete rows for downstream jobs."""
    return store_complete_rows(
        read_holders(csv_path, workspace, infer_schema, by_name), workspace
    )


def quarantine_export(
    lines: DataFrame, workspace: Workspace, by_name: bool = False
) -> Quarantine:
    """Write valid lines to the typed table ``accepted`` and invalid lines to ``quarantine``.

    Quarantined lines keep their location, raw text and rejection reason so they can be fixed at
    the source. The row counts of both tables are reported as ``line_counts``.
    """
    is_valid = col("reason").isNull()
    rejected_text = when(~is_valid, col("line_text"))
    validated_df = validate_lines(lines, by_name).withColumn("line_text", rejected_text)
    observation = Observation()
    with cached(validated_df):
        observed_df = validated_df.observe(
            observation,
            count_if(is_valid).alias("accepted"),
            count("reason").alias("rejected"),
        )
        accepted_df = observed_df.filter(is_valid).select(
            "file_name", "line_no", *HOLDER_COLUMNS
        )
        result = Quarantine(
            workspace.publish("accepted", accepted_df),
            workspace.publish(
                "quarantine", validated_df.filter(~is_valid).drop(*HOLDER_COLUMNS)
            ),
        )
    workspace.report("line_counts", observation.get)
    return result
