"""Parallel reader for delimited files of any size or name. The number of tasks scales with file size.

Quoted fields may contain line breaks, so a task that starts mid-file cannot tell whether its first line starts a
record. Files are therefore read in two passes, in line-aligned *splits*:

1. Summarize each split for both possible start states, at a record boundary and inside quotes: whether it ends
   inside quotes, how many records start in it, and the offset of the first one.
2. Resolve the actual start states with window functions over each file's summaries (one row per split). Prefix
   sums of the record counts give the row numbers.
3. Read the splits again, now aligned to record boundaries, and parse them with native Spark expressions.

Records end with LF or CRLF. A field that starts with a double quote may contain separators, line breaks and doubled
quotes. All other quotes and all backslashes are literal data. Text is UTF-8, and a byte-order mark is stripped.
"""

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quaybook.errors import ConfigError
from quaybook.functions.sql import array, literal, named_struct
from quaybook.relational.packing import repartition_by_bytes, get_max_partition_bytes
from quaybook.sources import listing
from quaybook.sources.decoding import NO_CELLS_MESSAGE, FETCH_FAILED_MESSAGE, SEPARATORS
from quaybook.storage.scratch import materialize

cloudpickle.register_pickle_by_value(listing)

# A split's text and its array of records are each a single Spark value. A task processes several splits in sequence.
SPLIT_BYTES = 2 << 20

NOT_UTF8_MESSAGE = "the file is not valid UTF-8"

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"?+'
_QUOTED_PARTS_PATTERN = '(?s)"((?:[^"]++|"")*+)"?+(.*)'
_RECORD_PATTERN = rf'(?!\z)(?:{_QUOTED_PATTERN})?+(?:[^"\n]++|(?<=<separator>){_QUOTED_PATTERN}|")*+\n?+'
_LINE_PATTERN = r"(?!\z)[^\n]*+\n?+"
_FIELD_PATTERN = (
    rf"<separator>((?:{_QUOTED_PATTERN})?+(?:[^<separator>\r\n]++|\r(?!\n))*+)"
)
_EMPTY_RECORD_PATTERN = r'\A(?:(?:"")?+<separator>)*+(?:"\z|(?:"")?+(?:\r?\n)?\z)'
_BYTE_ORDER_MARK = "X'EFBBBF'"


@dataclass(frozen=True)
class Dialect:
    """Parsing options for delimited files.

    If ``separator`` is unset, each file uses the most frequent of comma, semicolon, tab and pipe in its first line.
    If ``multiline`` is false, every line is a record, so an unclosed quote corrupts only that record.
    """

    separator: str | None = None
    multiline: bool = True

    def __post_init__(self):
        if self.separator is not None and (
            len(self.separator) != 1 or self.separator in '"\r\n'
        ):
            raise ConfigError(
                f"A separator is one character, and no quote or line break; got {self.separator!r}"
            )


class DelimitedFiles:
    """Reader for a file listing, such as one from ``inbox.list_files``. The constructor runs the first pass.

    Other listing columns are passed through to the results. Files must not change until ``records`` has been read.
    """

    def __init__(
        self,
        files: DataFrame,
        dialect: Dialect = Dialect(),
        split_bytes: int = SPLIT_BYTES,
    ):
        self._dialect = dialect
        self._carried = [
            name for name in files.columns if name not in ("root_uri", "size")
        ]
        step = min(split_bytes, get_max_partition_bytes(files.sparkSession))
        starts = f"explode(sequence(0L, greatest(size - 1, 0L), {step}L)) AS start"
        splits = (
            self._with_separator(files)
            .selectExpr("*", starts)
            .selectExpr("*", f"least(start + {step}, size) end")
        )
        self._splits = materialize(
            _align_splits_to_records(self._outlined(_read_line_ranges(splits)))
        )

    def problems(self) -> DataFrame:
        """Return files that yield no records, with their ``problem``: fetch failure, invalid UTF-8 or no cells."""
        return self._splits.where("is_first AND problem IS NOT NULL").select(
            *self._carried, "problem"
        )

    def headers(self) -> DataFrame:
        """Return the first record of each file, reading only the split that contains it."""
        return self._parsed(self._splits.where("is_first"), "slice({}, 1, 1)")

    def records(self, file_metadata: DataFrame | None = None) -> DataFrame:
        """Return each record's 1-based ``row_no``, its ``cells`` (empty cells are null) and an ``is_empty`` flag.

        Each row also has its file's count of ``records`` and of ``data_rows`` (non-empty records after the header).
        ``file_metadata`` has one row per ``file_id`` and is joined before the splits are read, which adds its columns
        without shuffling any records.
        """
        if file_metadata is None:
            return self._parsed(self._splits, "{}")
        return self._parsed(
            self._splits.join(file_metadata, "file_id"),
            "{}",
            *file_metadata.drop("file_id").columns,
        )

    def _with_separator(self, files: DataFrame) -> DataFrame:
        if self._dialect.separator is not None:
            return files.withColumn("separator", F.lit(self._dialect.separator))
        first_lines = _read_line_ranges(
            files.selectExpr("*", "0L AS start", "1L AS end")
        )
        ranks = (
            named_struct(
                others=f"length(replace(text, {literal(sep)}, ''))",
                turn=str(index),
                separator=literal(sep),
            )
            for index, sep in enumerate(SEPARATORS)
        )
        return materialize(
            first_lines.selectExpr(
                *files.columns, f"array_min({array(ranks)}).separator AS separator"
            )
        )

    def _records_of(self, text: str) -> str:
        return f"regexp_extract_all({text}, {_pattern_with_separator(_RECORD_PATTERN if self._dialect.multiline else _LINE_PATTERN)}, 0)"

    def _outlined(self, splits: DataFrame) -> DataFrame:
        """Replace each split's text with a summary per start state: ``closed`` (at a record) and ``open`` (in quotes).

        The ``open`` state is simulated by prepending a quote. A sentinel after the final line break reveals the end
        state: it parses as a separate record unless a quote is still open.
        """
        marked = splits.withColumn(
            "mark", F.expr(r"IF(endswith(text, '\n'), '\r', '')")
        )
        closed_expr = self._records_of("concat(text, mark)")
        open_expr = self._records_of("concat('\"', text, mark)")
        may_be_open = f"start > 0 AND {literal(self._dialect.multiline)}"
        parsed = marked.selectExpr(
            "*",
            f"{closed_expr} AS closed",
            f"IF({may_be_open}, {open_expr}, NULL) AS open",
        )

        def build_summary(records: str, skip_count: int) -> str:
            ends_closed = f"(mark <> '' AND try_element_at({records}, -1) = mark)"
            new_records = f"slice({records}, {1 + skip_count}, size({records}) - {skip_count} - int({ends_closed}))"
            return named_struct(
                ends_open=f"coalesce(NOT {ends_closed}, false)",
                records=f"size({records}) - {skip_count} - int({ends_closed})",
                filled=f"size(filter({new_records}, line -> NOT regexp_like(line, {_pattern_with_separator(_EMPTY_RECORD_PATTERN)})))",
                skipped=f"octet_length({records}[0]) - 1" if skip_count else "0",
            )

        return parsed.selectExpr(
            "* EXCEPT (text, mark, closed, open)",
            f"{build_summary('closed', 0)} AS closed",
            f"{build_summary('open', 1)} AS open",
            f"start = 0 AND NOT regexp_like(coalesce(get(closed, 0), ''), {_pattern_with_separator(_EMPTY_RECORD_PATTERN)}) AS has_headers",
        ).where("start < end OR start = 0")

    def _parsed(
        self, splits: DataFrame, records_template: str, *extra_columns: str
    ) -> DataFrame:
        texts = _read_line_ranges(splits.where("problem IS NULL").drop("problem"))
        passthrough_columns = [*self._carried, *extra_columns, "records", "data_rows"]
        file_changed_error = (
            "raise_error(concat(path, ' changed while it was read: ', problem))"
        )
        text = f"IF(problem IS NULL, text, {file_changed_error})"
        lines = texts.selectExpr(
            *(*passthrough_columns, "records_before", "separator"),
            f"posexplode({records_template.format(self._records_of(text))}) AS (position, line)",
        )
        if not self._dialect.multiline:
            lines = lines.withColumn("line", F.regexp_replace("line", r"\r?\n", ""))
        row_no = "records_before + position + 1 AS row_no"
        is_empty = r"line IN ('', '\n', '\r\n') AS is_empty"
        return lines.selectExpr(
            *passthrough_columns, row_no, f"{_cells('line')} AS cells", is_empty
        )


def _read_line_ranges(ranges: DataFrame) -> DataFrame:
    """Advance ``start`` and ``end`` to line boundaries and add the range's ``text``, or a ``problem`` on failure."""
    schema = f"{ranges.drop('start', 'end').schema.toNullable().toDDL()}, {from_arrow_schema(listing.LINES_SCHEMA).toDDL()}"
    fetched = repartition_by_bytes(
        ranges, "end - start", ["file_id", "start"]
    ).mapInArrow(listing.fetch_lines, schema)
    content = f"IF(start = 0 AND startswith(content, {_BYTE_ORDER_MARK}), substring(content, 4), content)"
    problem = f"coalesce({literal(FETCH_FAILED_MESSAGE + ': ')} || fault, IF(text IS NULL, {literal(NOT_UTF8_MESSAGE)}, NULL))"
    decoded = fetched.selectExpr(
        "* EXCEPT (content)", f"try_validate_utf8(string({content})) AS text"
    )
    return decoded.selectExpr(
        "* EXCEPT (fault, text)", f"{problem} AS problem", "coalesce(text, '') AS text"
    )


def _align_splits_to_records(summaries: DataFrame) -> DataFrame:
    """Return the splits in which a record starts, aligned to record boundaries, with a ``records_before`` count.

    Each split either resets the quote state to a known value, preserves it or toggles it. A split's start state
    therefore follows from the last reset and the number of toggles since.
    """
    file_window = "OVER (PARTITION BY file_id)"
    ordered_spec = "PARTITION BY file_id ORDER BY start"
    preceding_window = (
        f"OVER ({ordered_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    reset_state = "IF(start = 0 OR closed.ends_open = open.ends_open, int(closed.ends_open) + swaps, NULL)"
    column_exprs = {
        "swaps": f"count_if(start > 0 AND closed.ends_open AND NOT open.ends_open) {preceding_window}",
        "outline": f"IF((coalesce(last({reset_state}, true) {preceding_window}, 0) + swaps) % 2 = 1, open, closed)",
        "records_before": f"coalesce(sum(outline.records) {preceding_window}, 0)",
        "records": f"sum(outline.records) {file_window}",
        "data_rows": f"sum(outline.filled - int(has_headers)) {file_window}",
        "problem": f"coalesce(min(problem) {file_window}, "
        f"IF(sum(outline.filled) {file_window} = 0, {literal(NO_CELLS_MESSAGE)}, NULL))",
        "is_first": "start = 0",
    }
    for name, expression in column_exprs.items():
        summaries = summaries.withColumn(name, F.expr(expression))
    start_aligned = summaries.where("is_first OR outline.records > 0").withColumn(
        "start", F.expr("start + outline.skipped")
    )
    aligned = start_aligned.withColumn(
        "end", F.expr(f"coalesce(lead(start) OVER ({ordered_spec}), size)")
    )
    return aligned.drop("closed", "open", "outline", "swaps", "has_headers")


def _cells(line: str) -> str:
    """Build a SQL expression that splits a record into unquoted fields."""
    fields = f"regexp_extract_all(concat(separator, {line}), {_pattern_with_separator(_FIELD_PATTERN)}, 1)"
    quoted_text, suffix = (
        f"regexp_extract(field, {literal(_QUOTED_PARTS_PATTERN)}, {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({quoted_text}, '""', '"') || {suffix}, field)"""
    return f"""transform({fields}, field -> IF(field IN ('', '"', '""'), NULL, {unquoted}))"""


def _pattern_with_separator(template: str) -> str:
    """Build a SQL expression that substitutes each row's separator into a regex template."""
    return f"replace({literal(template)}, '<separator>', concat({literal(r'\x{')}, hex(ascii(separator)), '}}'))"
