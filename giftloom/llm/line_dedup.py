"""Deduplicates runs of lines across a corpus using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm.tables import (
    skew_join_summary,
    let,
    sanitize_text,
    stored,
    select_texts,
)

WHITESPACE_CHARS = " \t\x0b\x0c\r"

# Composite key that identifies and orders documents, even when ids are duplicated or null.
DOCUMENT_KEYS = ["lacks_id", "id", "text_hash"]
WINDOW_KEYS = ["forward_hash", "backward_hash"]


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, and add ``n_lines``, ``n_removed`` and ``removed_spans``.

    Every window of ``window_size`` consecutive lines is hashed to 128 bits. The first occurrence by ``doc_id`` and
    line number is kept, and lines covered by any later occurrence are removed, even within the same document. The
    first copy of every line is therefore preserved. ``removed_spans`` lists the merged line ranges, zero-based and
    inclusive.

    Lines are split on line feeds and trimmed before comparison. Blank lines are ignored, and are removed only when
    inside a removed window. Texts shorter than the window are unchanged, null texts stay null, and fully duplicated
    texts become empty. Null ids sort last, ties on id are broken by text hash, and rows equal in both are treated as
    one document and get the same result. Other columns pass through unless an output column has the same name.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one line")
    # Compute the keys in a separate projection so that each text is hashed once rather than once per window.
    keyed_texts = select_texts(documents).select(*_document_key_columns(), "text")
    windows = stored(
        keyed_texts.select(
            *DOCUMENT_KEYS, F.inline(_hash_line_windows(F.col("text"), window_size))
        ),
        "windows",
    )
    duplicate_spans = (
        _find_duplicate_windows(windows)
        .groupBy(DOCUMENT_KEYS)
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )
    rows = documents.select(F.struct("*").alias("row"), *_document_key_columns()).join(
        duplicate_spans, DOCUMENT_KEYS, "left"
    )
    rows = rows.select(
        "row", let(F.sort_array(F.coalesce("spans", F.array())), _merged).alias("spans")
    )

    text = F.col("row.text").cast("string")
    spans = F.col("spans")
    output_exprs = {
        "text": F.when(F.size(spans) == 0, text).otherwise(
            _remove_spans(_split_lines(text), spans)
        ),
        "n_lines": F.when(text != "", F.size(_split_lines(text))).otherwise(0),
        "n_removed": F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + _span_length(span)
        ),
        "removed_spans": spans,
    }
    columns = [
        output_exprs.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in documents.columns
    ]
    return rows.select(
        *columns, *[expr.alias(name) for name, expr in output_exprs.items()]
    )


def _document_key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    key_exprs = (
        doc_id.isNull(),
        F.coalesce(doc_id, F.lit(0)),
        F.xxhash64(sanitize_text(F.col("text"))),
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, DOCUMENT_KEYS)]


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(text: Column, size: int) -> Column:
    """Return the two hashes and the first and last line numbers of each sliding window."""
    numbered_lines = F.transform(
        _split_lines(text),
        lambda line, number: F.struct(
            number.alias("number"), F.btrim(line, F.lit(WHITESPACE_CHARS)).alias("line")
        ),
    )

    def build_windows(lines: Column) -> Column:
        def hash_window(last_line: Column, start: Column) -> Column:
            window_lines = [lines[start + offset]["line"] for offset in range(size)]
            hashes = F.xxhash64(*window_lines), F.xxhash64(
                F.lit(size), *reversed(window_lines)
            )
            bounds = lines[start]["number"].alias("first"), last_line["number"].alias(
                "last"
            )
            return F.struct(
                *[value.alias(name) for value, name in zip(hashes, WINDOW_KEYS)],
                *bounds
            )

        return F.transform(F.slice(lines, size, F.size(lines)), hash_window)

    return let(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""), build_windows
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct(*DOCUMENT_KEYS, "first")
    summary = windows.groupBy(WINDOW_KEYS).agg(
        F.min(position).alias("earliest"), F.count("*").alias("copies")
    )
    duplicates = stored(summary.filter(F.col("copies") > 1), "repeated-windows")
    return skew_join_summary(windows, duplicates, WINDOW_KEYS, "copies").filter(
        position != F.col("earliest")
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes that they are sorted and that none contains another."""

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(spans, index)["first"] > F.get(spans, index - 1)["last"] + 1,
            F.lit(True),
        )

    start_spans = F.filter(spans, lambda _, index: has_gap_before(index))
    end_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
    return F.zip_with(
        start_spans,
        end_spans,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    def build_mask_segment(span: Column, index: Column) -> Column:
        gap_length = span["first"] - F.coalesce(
            F.get(spans, index - 1)["last"] + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(False), gap_length),
            F.array_repeat(F.lit(True), _span_length(span)),
        )

    removal_mask = F.flatten(F.transform(spans, build_mask_segment))
    return F.array_join(
        F.zip_with(
            lines,
            removal_mask,
            lambda line, is_removed: F.when(is_removed, None).otherwise(line),
        ),
        "\n",
    )


def _span_length(span: Column) -> Column:
    return span["last"] - span["first"] + 1
