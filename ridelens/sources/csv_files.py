"""CSV reader that resolves columns by header name, so each file may have a different header.

Spark's CSV source applies a declared schema by position, which silently swaps sensor columns in a shard
with a different column order. Here each task reads the file's header along with its split, so lines are
parsed without a join or a shuffle. Quoted fields may contain commas and doubled quotes, but not line
breaks.
"""

import glob
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.numeric import nan_to_null
from ridelens.operators.ranking import is_among_smallest
from ridelens.schema import ROW_NO, TRIP_ID
from ridelens.sources.listing import (
    FILE_PATH,
    FILE_NO,
    find_files,
    resolve_folder_uri,
    read_chunks,
)
from ridelens.sources.storage import Location, checkpoint

BAD_LINE = "bad_line"

_QUOTED_OR_BARE_FIELD = r' *+"((?:[^"]++|"")*+)" *+,|([^,]*+),'
_NUMBER_OR_MISSING = r" *(?i:[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|na|null)? *"
_PLAIN_LINE = r"^[-+.,0-9eE]*+\z"


@dataclass(frozen=True)
class CsvFiles:
    """CSV files under `path` that match the glob `pattern`, which may also have wildcards in folder names.

    `columns` declares the schema: each column is read as a double, in addition to the 64-bit trip id.
    `file_limit` restricts reading to the first N files in path order.
    `optional_id` makes the trip id nullable like any other field.
    """

    spark: SparkSession
    path: str
    columns: Sequence[str]
    file_limit: int | None = None
    pattern: str = "*.csv"
    optional_id: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, columns: Sequence[str], **options
    ) -> "CsvFiles":
        """Create a source from a single file, a folder of `*.csv` files, or a glob such as `data/*/features/*.csv`."""
        if Location(spark, path).is_file():
            folder, separator, file_name = path.rpartition("/")
            return cls(
                spark,
                folder or separator or ".",
                columns,
                pattern=glob.escape(file_name),
                **options,
            )
        glob_match = re.search(r"[^/]*[*?[].*", path)
        if not glob_match or Location(spark, path).exists():
            return cls(spark, path, columns, **options)
        return cls(
            spark,
            path[: glob_match.start()] or ".",
            columns,
            pattern=glob_match[0],
            **options,
        )

    def find(self) -> DataFrame:
        """List the relative `file_path`, `file_no` and `size` of all currently matching files, including empty ones."""
        if not Location(self.spark, self.path).exists():
            raise FileNotFoundError(f"there is nothing at {self.path}")
        return find_files(self.spark, self._root, self.pattern)

    @cached_property
    def files(self) -> DataFrame:
        """The files to read: a snapshot of `find` taken on first access and capped at `file_limit`."""
        files_df = checkpoint(self.find())
        if self.file_limit is None:
            return files_df
        return files_df.filter(
            is_among_smallest(files_df, F.col(FILE_NO), lambda _: self.file_limit)
        )

    def scan(self, files_df: DataFrame | None = None) -> DataFrame:
        """Parse the non-empty lines of `files_df` (default: all files) into `file_path`, `row_no` and typed columns.

        Unknown columns are dropped; missing columns and empty, NaN, NA or null fields become null. A line is
        malformed if it has more fields than its header, no valid 64-bit trip id, or a non-numeric value, and
        its raw text is kept in `bad_line`. `row_no` is a struct of two numbers that sorts by file path, then line.
        """
        expected_columns = (TRIP_ID, *self.columns)
        header_names = F.col("names")
        chunks_df = read_chunks(
            self.files if files_df is None else files_df, self._root
        ).withColumn("names", _parse_header_names())
        column_indexes = {
            f"{name}_at": F.array_position(header_names, name).cast("int") - 1
            for name in expected_columns
        }
        indexed_df = chunks_df.withColumns(
            column_indexes | {"width": F.size(header_names)}
        )
        raw_line = F.col("piece")
        line = F.when(
            raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
        ).otherwise(raw_line)
        raw_lines_df = indexed_df.select(
            "*",
            F.posexplode(F.split(F.col("lines").cast("string"), "\n")).alias(
                "no", "piece"
            ),
        )
        lines_df = raw_lines_df.filter(~raw_line.isin("", "\r")).withColumns(
            {"line": line, "fields": _fields(line)}
        )

        raw_values = {name: F.get("fields", f"{name}_at") for name in expected_columns}
        typed_values = {
            name: raw_value.try_cast("bigint" if name == TRIP_ID else "double")
            for name, raw_value in raw_values.items()
        }
        # Casts also accept values such as "1d" or "inf". Lines matching _PLAIN_LINE have none, so they skip the full regex.
        casts_succeeded = reduce(
            operator.and_,
            (F.isnotnull(name) | (raw_values[name] == "") for name in self.columns),
        )
        matches_number_regex = F.concat_ws("\n", F.lit(""), *raw_values.values()).rlike(
            rf"^(?:\n{_NUMBER_OR_MISSING})*\z"
        )
        has_valid_values = (
            casts_succeeded & F.col("line").rlike(_PLAIN_LINE)
        ) | matches_number_regex
        has_valid_id = F.isnotnull(TRIP_ID) | (
            F.lit(self.optional_id) & ~raw_values[TRIP_ID].rlike(r"\d")
        )
        is_valid = (
            (F.size("fields") <= F.col("width")) & has_valid_id & has_valid_values
        )
        # The explode blocks predicate pushdown. Without it, each part of the condition would split the line again.
        validated_df = lines_df.withColumns(typed_values).withColumn(
            "bad", F.explode(F.array(~is_valid.eqNullSafe(True)))
        )
        return validated_df.select(
            FILE_PATH,
            F.struct(FILE_NO, (F.col("offset") + F.col("no")).alias("place")).alias(
                ROW_NO
            ),
            TRIP_ID,
            *(nan_to_null(name).alias(name) for name in self.columns),
            F.when(F.col("bad"), F.col("line")).alias(BAD_LINE),
        )

    def read(self) -> DataFrame:
        """Parse all files and return only the valid rows."""
        return select_valid_rows(self.scan())

    def missing_columns(self) -> list[str]:
        """Return the declared columns missing from every header, if any headers exist. Individual files may lack others."""
        expected_columns = (TRIP_ID, *self.columns)
        headers_df = self._headers().filter(F.size("names") > 0)
        presence_df = headers_df.agg(
            *(F.max(F.array_contains("names", name)) for name in expected_columns)
        )
        return [
            name
            for name, is_present in zip(expected_columns, presence_df.first())
            if is_present is False
        ]

    def audit(self) -> DataFrame:
        """Return one row per file with its valid line, malformed line and trip counts, and any schema mismatches."""
        counts_df = _count_lines_per_file(self.scan())
        header_names = F.col("names")
        expected_columns = F.lit([TRIP_ID, *self.columns])
        unknown_columns = F.filter(
            header_names, lambda name: ~F.array_contains(expected_columns, name)
        )
        return (
            self._headers()
            .join(counts_df, FILE_PATH, "left")
            .fillna(0)
            .select(
                *counts_df.columns,
                F.sort_array(F.array_except(expected_columns, header_names)).alias(
                    "missing_columns"
                ),
                F.sort_array(F.transform(unknown_columns, F.lower)).alias(
                    "unknown_columns"
                ),
                (header_names == expected_columns).alias("standard_header"),
            )
        )

    @property
    def _root(self) -> str:
        return resolve_folder_uri(self.spark, self.path)

    def _headers(self) -> DataFrame:
        """Return the column `names` of each file, reading only its header line."""
        return read_chunks(self.files, self._root, headers_only=True).select(
            FILE_PATH, _parse_header_names().alias("names")
        )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Filter malformed rows out of a `CsvFiles.scan` result and drop the `bad_line` column."""
    return parsed_df.filter(F.col(BAD_LINE).isNull()).drop(BAD_LINE)


def _count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    is_valid = F.isnull(BAD_LINE)
    trip_counts_df = parsed_df.groupBy(
        FILE_PATH, F.when(is_valid, F.col(TRIP_ID)).alias(TRIP_ID)
    ).agg(F.count_if(is_valid).alias("good"), F.count_if(~is_valid).alias("bad"))
    return trip_counts_df.groupBy(FILE_PATH).agg(
        F.sum("good").alias("good_lines"),
        F.sum("bad").alias("bad_lines"),
        F.count(TRIP_ID).alias("trips"),
    )


def _parse_header_names() -> Column:
    header = F.col("header").cast("string")
    names = F.transform(_fields(header), lambda name: _ascii_lower(F.trim(name)))
    return F.when(header == "", F.array()).otherwise(names)


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. The slower regex runs only on lines that contain a quote."""
    newline_delimited = F.regexp_replace(
        F.concat(line, F.lit(",")), _QUOTED_OR_BARE_FIELD, "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII only, which suffices for declared names and saves each executor seconds loading Unicode case tables."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
