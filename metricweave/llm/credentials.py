"""Find credentials in texts, also those whose parts only tell something together."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from metricweave.llm.tables import read_documents

Span = tuple[str, int, int]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "key", "identifier", "endpoint")

#: Parts that are too common to report alone: bare keys, and the identifiers and endpoints they belong to.
KEY = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_id|access_key(?:_id)?)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.ASCII | re.IGNORECASE)
ENDPOINT = re.compile(r"""\b(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", re.ASCII)
_SIGN = re.compile("[:=]")  # without one of these, neither assignments, identifiers nor endpoints match


def plain_spans(text: str) -> list[Span]:
    """Secrets that show by themselves, as (kind, start, end) in code points."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if _SIGN.search(text) else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class _Places:
    """Spans to be asked whether one of them lies in a range."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.spans = sorted(spans)
        self.furthest = list(accumulate((end for _, end in self.spans), max))

    def any_in(self, low: int, high: int) -> bool:
        """Whether a span ends at ``low`` or later and starts at ``high`` or earlier."""
        before = bisect_right(self.spans, high, key=lambda span: span[0])
        return before > 0 and self.furthest[before - 1] >= low


def linked_spans(text: str, plain: list[Span], scope: int = 300) -> list[Span]:
    """Weak candidates that a complementary part within ``scope`` code points confirms.

    A bare key of letters in both cases and digits needs an identifier or an
    endpoint nearby; these need a bare key or a plain secret nearby. The parts
    are joined as intervals, by binary search in sorted spans, so that a text
    full of them costs no more than sorting them.
    """
    secrets = _Places([(start, end) for _, start, end in plain])
    keys = [
        m.span() for m in KEY.finditer(text)
        if any(map(str.isdigit, m[0])) and m[0].lower() != m[0] != m[0].upper() and not secrets.any_in(m.start() + 1, m.end() - 1)
    ]
    if not (keys or plain) or not _SIGN.search(text):
        return []
    parts = {"identifier": [m.span() for m in IDENTIFIER.finditer(text)], "endpoint": [m.span() for m in ENDPOINT.finditer(text)]}
    opened, closing = _Places(parts["identifier"] + parts["endpoint"]), _Places(secrets.spans + keys)
    found = [("key", *s) for s in keys if opened.any_in(s[0] - scope, s[1] + scope)]
    return found + [(kind, *s) for kind, spans in parts.items() for s in spans if closing.any_in(s[0] - scope, s[1] + scope)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans: the secrets of every whole text, as an array of (kind, start, end, linked).

    ``linked`` marks what only its neighbours make suspicious. Offsets count
    code points, the end exclusive; spans are ordered by start, then kind. Null
    and empty texts have none. Each repeated row is scanned; other columns are
    ignored.
    """

    def spans(text: str) -> list[dict]:
        plain = plain_spans(text)
        found = [(start, KINDS.index(kind), end, False) for kind, start, end in plain]
        found += [(start, KINDS.index(kind), end, True) for kind, start, end in linked_spans(text, plain)]
        return [{"kind": KINDS[kind], "start": start, "end": end, "linked": linked} for start, kind, end, linked in sorted(found)]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [spans(text or "") for text in batch["text"]]})

    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    found = "array<struct<kind: string, start: bigint, end: bigint, linked: boolean>>"
    return rows.mapInPandas(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {found}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, a digest of the plain ones, and all spans."""
    written = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return scan_secrets(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *[f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint) as n_{kind}" for kind in KINDS[:3]],
        f"sha2({written.format('filter(spans, s -> not s.linked)')}, 256) as base_sha256",
        f"{written.format('spans')} as spans",
    )
