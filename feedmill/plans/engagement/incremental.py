"""Incrementally load new engagement lines into a date-partitioned dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedmill.functions.times import parse_wall_clock
from feedmill.operators.lookup import lookup_join
from feedmill.operators.ordering import sort_for_partitioned_write
from feedmill.plans.engagement.load import (
    CODEC,
    cache_validated_lines,
    select_quarantine_rows,
)
from feedmill.plans.engagement.records import stored_columns
from feedmill.schemas import Schema
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.sinks.datasets import write_avro, write_parquet
from feedmill.sources.datasets import read_avro, read_parquet
from feedmill.storage import Storage, escape_glob, require_path
from feedmill.workspace import cut_lineage, run_concurrently

# The ledger is a bitmap of processed lines, with one row per block of 64 consecutive ids in a file.
_BLOCK_EXPR = "shiftright(line_id, 6) AS block"
_LEDGER_SCHEMA = "file_name string, block bigint, bits bigint, run_no int"
_BIT_MASK_EXPR = "shiftleft(1L, int(line_id & 63))"


class IncrementalLoad:
    """An incremental load from a landing table into a dataset under ``folder``.

    Lines are identified by file name and ``line_id``, which must be stable across runs.
    ``create_landing_table`` produces stable ids as long as files are only added or appended to.

    Each run writes valid records to ``records/run_no=N/event_date=D``, invalid lines to
    ``quarantine/run_no=N``, and finally the ids of both to ``ledger/run_no=N``. Writing the ledger
    commits the run. An uncommitted run is retried under the same number, overwriting its partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema = ENGAGEMENT,
        zone: str = "UTC",
    ):
        self._spark = spark
        self._schema = schema
        self._zone = zone
        self._folder = require_path(folder, "dataset folder")
        self._storage = Storage(spark)

    def run(self, lines: DataFrame) -> int | None:
        """Load the unprocessed lines. Return the run number, or None if there are no new lines."""
        run_no = self._last_run() + 1
        if run_no > 1:
            lines = self._unseen(lines, run_no)
            if lines is None:
                return None
        with cache_validated_lines(lines, self._schema, self._zone) as validated_df:
            event_date = (
                parse_wall_clock(col("record.Timestamp"))
                .cast("date")
                .alias("event_date")
            )
            valid_df = validated_df.filter("reason IS NULL").select(
                "line_id", event_date, *stored_columns(self._schema)
            )
            sorted_df = sort_for_partitioned_write(
                valid_df, ["event_date", "line_id"], validated_df.count()
            ).drop("line_id")
            partition = f"run_no={run_no}"
            run_concurrently(
                self._spark,
                lambda: write_avro(
                    sorted_df,
                    f"{self._folder}/records/{partition}",
                    self._schema,
                    CODEC,
                    "event_date",
                ),
                lambda: write_parquet(
                    select_quarantine_rows(validated_df),
                    f"{self._folder}/quarantine/{partition}",
                ),
            )
            write_parquet(
                _build_line_bitmaps(validated_df), f"{self._folder}/ledger/{partition}"
            )
        return run_no

    def records(self) -> DataFrame:
        """Return the records from all committed runs, with their ``run_no`` and ``event_date``."""
        df = read_avro(
            self._spark,
            f"{self._folder}/records",
            self._schema,
            "run_no int, event_date date",
        )
        return df.filter(col("run_no") <= self._last_run())

    def quarantined(self) -> DataFrame:
        df = self._spark.read.parquet(escape_glob(f"{self._folder}/quarantine"))
        return df.filter(col("run_no") <= self._last_run())

    def _last_run(self) -> int:
        ledger = f"{self._folder}/ledger"
        last = max(
            (
                int(name.partition("=")[2])
                for name in self._storage.names(ledger)
                if "=" in name
            ),
            default=0,
        )
        return (
            last
            if last == 0 or self._storage.is_committed(f"{ledger}/run_no={last}")
            else last - 1
        )

    def _unseen(self, lines: DataFrame, run_no: int) -> DataFrame | None:
        """Find unprocessed lines by comparing id bitmaps, to avoid shuffling the text of previously loaded lines."""
        ledger = read_parquet(self._spark, f"{self._folder}/ledger", _LEDGER_SCHEMA)
        new_bitmaps = cut_lineage(
            _build_line_bitmaps(lines)
            .selectExpr("file_name", "block", "bits AS offered", "0L AS loaded")
            .union(
                ledger.filter(col("run_no") < run_no).selectExpr(
                    "file_name", "block", "0L", "bits"
                )
            )
            .groupBy("file_name", "block")
            .agg(expr("bit_or(offered) & ~bit_or(loaded) AS new_bits"))
            .filter("new_bits != 0")
        )
        first_block = new_bitmaps.agg(F.min("block")).first()[0]
        if first_block is None:
            return None
        # When ids increase with arrival order, this lower bound lets the scan skip most processed lines.
        recent_df = lines.filter(col("line_id") >= first_block * 64).selectExpr(
            "*", _BLOCK_EXPR
        )
        matched_df = lookup_join(
            recent_df, new_bitmaps, ["file_name", "block"], spread_by="line_id"
        )
        return matched_df.filter(f"new_bits & {_BIT_MASK_EXPR} != 0").select(
            *lines.columns
        )


def _build_line_bitmaps(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name", expr(_BLOCK_EXPR)).agg(
        expr(f"bit_or({_BIT_MASK_EXPR}) AS bits")
    )
