"""Rejecting repetitive or incompressible texts by their zstandard ratio.

The ratio of a text's size to its compressed size is high for repetition and
near one for encoded or random data. It also rises with the length of the
text, so each length band has limits of its own. Fixed chunks are held to the
limits of their size too, which finds a bad stretch inside a long good text.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import as_bytes


class Band(NamedTuple):
    """Limits of the ratio for texts of at most `max_bytes`."""

    max_bytes: float
    least: float
    most: float


#: About 0.1 wider than the ratios of 3,300 texts marked as good (see `measured_bands`), and more where they were few.
#: Below 64 bytes the ratio says nothing.
BANDS = (
    Band(64, 0.0, float("inf")), Band(128, 0.75, 1.5), Band(256, 0.95, 1.75), Band(512, 1.2, 1.9), Band(1024, 1.3, 2.1),
    Band(2048, 1.5, 2.25), Band(4096, 1.7, 2.35), Band(8192, 1.8, 2.45), Band(16_384, 1.9, 2.55), Band(65_536, 1.9, 2.7),
    Band(float("inf"), 1.9, 3.0),
)
CHUNK_BYTES = 4096

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
_NOT_CHARS = SPACES + bytes(range(0x80, 0xC0))  # UTF-8 continuation bytes don't start a character

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, most_chunk_ratio double, least_chunk_ratio double, kept boolean")


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def ratio(data: bytes) -> float:
    return len(data) / len(_compressor().compress(data))


def within_band(size: int, value: float, bands: tuple[Band, ...] = BANDS) -> bool:
    band = next(b for b in bands if size <= b.max_bytes)
    return band.least <= value <= band.most


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words covered by windows of `window` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(mixed, kind="stable")
    equal = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(equal):
        return 0  # no two hashes are equal, so no two windows are
    seen: dict[tuple[bytes, ...], int] = {}
    repeated = np.zeros(n + 1, bool)
    for at in np.unique(np.concatenate([order[equal], order[equal + 1]])).tolist():
        first = seen.setdefault(tuple(words[at:at + window]), at)
        if first != at:
            repeated[first] = repeated[at] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def judge(data: bytes, bands: tuple[Band, ...] = BANDS) -> tuple:
    """The values of RESULT for one text in UTF-8."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    whole = ratio(data) if data else 1.0
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    if len(chunks) == 1:
        ratios = [whole]
    else:
        if len(chunks) > 1 and len(chunks[-1]) < CHUNK_BYTES // 2:
            chunks[-2:] = [chunks[-2] + chunks[-1]]  # no short last chunk
        ratios = [ratio(c) for c in chunks] or [1.0]
    fits = within_band(len(data), whole, bands) and all(within_band(len(c), r, bands) for c, r in zip(chunks, ratios, strict=False))
    return (len(words), len(data.translate(None, _NOT_CHARS)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, whole, max(ratios), min(ratios), not failed and fits)


def measured_bands(accepted: DataFrame, slack: float = 0.1, bands: tuple[Band, ...] = BANDS) -> tuple[Band, ...]:
    """Bands for another kind of text, from texts that are known to be good.

    The limits lie `slack` outside all but the lowest and highest thousandth of
    the ratios of their length. A length without such texts keeps the limits of `bands`.
    """

    @F.arrow_udf("double")
    def text_ratio(text: pa.Array) -> pa.Array:
        return pa.array([ratio(data) for data in as_bytes(text)], pa.float64())

    size = F.octet_length("text")
    band = sum(((size > b.max_bytes).cast("int") for b in bands[:-1]), F.lit(0)).alias("band")
    limits = accepted.filter("text <> ''").select(band, text_ratio(F.col("text").cast("string")).alias("ratio")).groupBy("band").agg(
        F.percentile_approx("ratio", [0.001, 0.999], 10_000).alias("limits"))
    found = {row["band"]: row["limits"] for row in limits.collect()}  # one row a band
    return tuple(Band(b.max_bytes, found[i][0] - slack, found[i][1] + slack) if i in found else b for i, b in enumerate(bands))


def compression_verdicts(docs: DataFrame, bands: tuple[Band, ...] = BANDS) -> DataFrame:
    """One row per document: doc_id, counts of its words, symbols and repeats, compression ratios, `kept`.

    `base_failed` marks texts with fewer than 10 words or with over 20 % of
    their words in repeated 5-word windows. Of the others, those are kept
    whose ratios lie inside the bands, as a whole and chunk by chunk.

    A missing text is judged as an empty one and fails. Rows are judged one by
    one, so repeated rows and missing ids get a result each; other columns
    play no part.
    """
    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.arrow_udf(f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>")
    def verdict(text: pa.Array) -> pa.Array:
        rows = [judge(data, bands) for data in as_bytes(text)]
        return pa.array([dict(zip(names, row, strict=True)) for row in rows], verdict_type)

    verdict_type = pa.struct([(n, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[f.split()[1]])
                              for n, f in zip(names, RESULT.split(", "), strict=True)])
    return docs.select("doc_id", verdict("text").alias("verdict")).select("doc_id", "verdict.*")
