"""Splitting mixed Chinese and Latin search text into keyword tokens.

Tokens are maximal runs of ASCII letters and digits, and pieces of maximal
runs of Han characters cut left to right into the longest vocabulary word
(a character matching no word is its own token). Every other character,
white space and full-width spaces included, separates tokens. Text is
lower-cased first.

With a vocabulary of moderate size the whole tokenizer is one JVM regular
expression: an alternation tried in order (ASCII run, then vocabulary words
longest first, then a single Han character) is exactly forward maximum
matching, and it runs inside whole-stage code generation. A very large
vocabulary would make that pattern unwieldy, so above `REGEX_WORD_LIMIT`
words the same rule runs in an Arrow-batched pandas UDF with the vocabulary
broadcast once per executor.
"""

from __future__ import annotations

import re

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGEX_WORD_LIMIT = 20000


_HAN = regex.compile(r"\p{Script=Han}+")  # as \p{IsHan} in a JVM pattern


def _is_han_word(w: str) -> bool:
    return _HAN.fullmatch(w) is not None


def vocabulary(vocab: DataFrame, column: str = "word") -> list[str]:
    """Distinct trimmed lower-case Han-only words, longest first.

    The vocabulary is a bounded lookup table; its size is checked before it
    is brought to the driver.
    """
    words = vocab.select(F.lower(F.trim(F.col(column))).alias("w")).filter(F.length("w") > 0).distinct()
    n = words.count()
    if n > 50 * REGEX_WORD_LIMIT:
        raise ValueError(f"vocabulary of {n} words is larger than this tokenizer supports")
    out = sorted({r.w for r in words.collect() if _is_han_word(r.w)}, key=lambda w: (-len(w), w))
    return out


def token_pattern(words: list[str]) -> str:
    """Java regex matching one token at a time, words tried longest first."""
    alts = ["[a-z0-9]+"] + [re.escape(w) for w in words] + [r"\p{IsHan}"]
    return "(" + "|".join(alts) + ")"


def tokens_regex(text: Column, words: list[str]) -> Column:
    """Array of tokens of `text` (already lower-cased)."""
    return F.regexp_extract_all(text, F.lit(token_pattern(words)), 1)


def _fmm(text: str | None, words: frozenset, longest: int) -> list[str]:
    if text is None:
        return None
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ("a" <= ch <= "z") or ("0" <= ch <= "9"):
            j = i
            while j < n and (("a" <= text[j] <= "z") or ("0" <= text[j] <= "9")):
                j += 1
            out.append(text[i:j])
            i = j
        elif _is_han_word(ch):
            j = i
            while j < n and _is_han_word(text[j]):
                j += 1
            k = i
            while k < j:
                for size in range(min(longest, j - k), 0, -1):
                    piece = text[k:k + size]
                    if size == 1 or piece in words:
                        out.append(piece)
                        k += size
                        break
        else:
            i += 1
            continue
        i = max(i, j)
    return out


def tokens_udf(spark, words: list[str]):
    """Arrow-batched tokenizer with a broadcast vocabulary (for very large vocabularies)."""
    bc = spark.sparkContext.broadcast(frozenset(words))
    longest = max((len(w) for w in words), default=1)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split_text(s: pd.Series) -> pd.Series:
        vocab = bc.value
        return s.map(lambda t: _fmm(t, vocab, longest))

    return split_text


def explode_tokens(df: DataFrame, text_col: str, vocab: DataFrame) -> DataFrame:
    """One row per token occurrence of `text_col`: adds token_index (from 0) and keyword."""
    words = vocabulary(vocab)
    text = F.lower(F.col(text_col))
    toks = tokens_regex(text, words) if len(words) <= REGEX_WORD_LIMIT else tokens_udf(df.sparkSession, words)(text)
    return df.select("*", F.posexplode(toks).alias("token_index", "keyword")).withColumn(
        "token_index", F.col("token_index").cast("int"))
