"""Line deduplication: remove later occurrences of repeated runs of lines, found by winnowing over line hashes."""

from itertools import chain

from pyspark.sql import DataFrame

from litscope.llm.repeats.extension import match_earlier
from litscope.llm.repeats.fragments import Span, slices_outside_spans, remove_repeats
from litscope.llm.repeats.winnowing import UnitCodec, Winnowing


def _non_blank_lines(text: bytes) -> list[bytes]:
    return list(filter(None, map(bytes.strip, text.split(b"\n"))))


def _remove_line_spans(text: bytes, spans: list[Span]) -> bytes:
    lines = text.split(b"\n")
    non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
    line_spans = [
        (non_blank_indices[start], non_blank_indices[stop - 1] + 1)
        for start, stop in spans
    ]
    return b"\n".join(chain.from_iterable(slices_outside_spans(lines, line_spans)))


def dedup_lines(
    documents: DataFrame, min_lines: int = 3, min_bytes: int | None = None
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    If ``min_bytes`` is set, shorter runs, including single lines, also qualify if they total at least that many bytes.

    Occurrences are ordered by document id, then by position in the text. Lines are compared with surrounding
    whitespace stripped. Blank lines neither count towards nor interrupt a run, and are removed with a run that
    encloses them. The minimum hash in each window of lines is a fingerprint shared by all its duplicates; positions
    are joined on that fingerprint, and matches are extended in both directions.

    Returns one row per input row: ``document``, ``doc_id``, ``n_lines``, ``n_removed``, the removed ``spans`` of
    lines, and the ``kept`` text. A null or empty text has no lines and yields an empty string. Rows with the same
    id and text get the same result, as neither precedes the other.
    """
    line_codec = UnitCodec(_non_blank_lines, b"\n".join)
    winnowing = Winnowing(
        line_codec, length=min_lines, seed=(min_lines + 1) // 2, min_bytes=min_bytes
    )
    result = remove_repeats(documents, winnowing, match_earlier, _remove_line_spans)
    return result.withColumnRenamed("n_units", "n_lines").withColumn(
        "kept", result["kept"].cast("string")
    )
