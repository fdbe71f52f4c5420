"""Find the spans of a text that may be personal data. This runs in Python because SQL gives no match offsets.

Every pattern takes time linear in the text, whatever the text.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from gridhaul.llm.batches import map_text_batches

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "name", "secret")

# The patterns of the base spans. An address is sought from its "@", and then extended to the left.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Looser patterns, whose first group the labelers judge. They are valid both for Arrow and for Python.
_CANDIDATE_PATTERNS = {
    "email": r"\b([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,4})",
    "phone": r"((?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4})\b",
    "ssn": r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b",
    "name": r"\b(?:(?:Dear|Dr|Mr|Mrs|Ms) )?([A-Z][a-zà-ÿ]{1,20} [A-Z][a-zà-ÿ]{1,30})",
    "secret": r"(?i:key|password|passwd|secret|token)[\"']? ?[:=] ?[\"']?([^\s\"']{6,})",
}
_MAX_INVALID_NUMBER_LENGTH = 40
_CONTEXT_CHARS = 40

_TEXT, _PLACE = pa.string(), pa.int64()
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": _TEXT,
            "start": _PLACE,
            "end": _PLACE,
            "base": pa.bool_(),
            "failed": pa.bool_(),
        }
        | {"before": _TEXT, "value": _TEXT, "after": _TEXT}
    )
)


def extract_candidates(text: Column | str = "text") -> Column:
    """The candidates in a text, by kind and then by start.

    Each has its ``kind``, its ``start`` and exclusive ``end`` in code points, its ``value`` and the text
    just ``before`` and ``after`` it. It is ``base`` if it matches a strict pattern and passes that
    pattern's check, and ``failed`` if it only matches. No other candidate overlaps a base one.
    """
    return map_text_batches(
        _extract_candidates_batch,
        from_arrow_type(_CANDIDATES_TYPE).simpleString(),
        text,
    )


def _extract_candidates_batch(texts: pa.Array) -> pa.Array:
    # Arrow's automaton tells quickly which texts need which pattern at all.
    needed = {
        kind: pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for kind, pattern in {"strict": "[0-9@]", **_CANDIDATE_PATTERNS}.items()
    }
    found = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.any(list(needed.values()), axis=0)):
        text = texts[row].as_py()
        spans = list(_find_strict_spans(text)) if needed["strict"][row] else []
        for kind, pattern in _CANDIDATE_PATTERNS.items():
            if needed[kind][row]:
                spans.extend(
                    (kind, *match.span(1), False, False)
                    for match in re.finditer(pattern, text, re.ASCII)
                )
        found[row] = _build_candidate_records(text, spans)
    return pa.array(found, _CANDIDATES_TYPE)


def _build_candidate_records(text: str, spans: list[tuple]) -> list[tuple]:
    taken = np.zeros(len(text), bool)
    for _, start, end, base, _ in spans:
        taken[start:end] |= base
    return [
        (kind, start, end, base, failed, *_slice_with_context(text, start, end))
        for kind, start, end, base, failed in sorted(
            spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:])
        )
        if base or not taken[start:end].any()
    ]


def _slice_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[max(start - _CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + _CONTEXT_CHARS],
    )


def _find_strict_spans(text: str) -> Iterator[tuple[str, int, int, bool, bool]]:
    free_from = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = free_from + len(
            text[free_from : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end(), True, False
        free_from = domain.end() if start < domain.start() else domain.start()
    for kind, pattern in _NUMBER_PATTERNS.items():
        for match in pattern.finditer(text):
            valid = _is_valid(kind, match[0])
            if valid or 9 <= len(match[0]) <= _MAX_INVALID_NUMBER_LENGTH:
                yield kind, *match.span(), valid, not valid


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn = (
        sum(divmod(int(digit) << (place % 2), 10))
        for place, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn) % 10 == 0
