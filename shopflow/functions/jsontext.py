"""Exact JSON text of object members, computed on the JVM.

Spark's JSON readers re-print numbers (`12.50` becomes `12.5`) when a number
is read into a string or a map of strings. The change feed writes money with
two decimals and downstream consumers expect that text unchanged, so before
parsing, every bare number that is the value of an object member is turned
into a JSON string holding its original text. Strings, nulls, booleans and
the envelope's `ts` member are left as they are, so `ts` still parses as a
number and a string `ts` is still rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?\d++(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_END = r"(?=\s*+[,}\]])"

# Each match goes on where the last one ended (\G) and passes over whole
# strings, so that text inside a string is never taken for a member. It ends
# at the next number that is a member's value, unless the member is "ts".
MEMBER_NUMBER = (
    rf'\G((?:[^"]++|(?!(?!"ts"){_STRING}\s*+:\s*+{_NUMBER}{_END}){_STRING})*+{_STRING}\s*+:\s*+)'
    rf"({_NUMBER}){_END}"
)


def quote_member_numbers(payload: Column | str) -> Column:
    """Rewrite `"k": 12.50` as `"k": "12.50"` for every member except `ts`."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.regexp_replace(col, MEMBER_NUMBER, '$1"$2"')


def is_integer_text(text: Column) -> Column:
    """True when a JSON text is an integer literal such as '2' or '-3'."""
    return text.cast("string").rlike(r"^-?\d+$")
