"""Find credentials in whole texts, linking parts that only mean something together.

Three kinds are credentials by their form alone: an assignment to a telling name,
a cloud access identifier, and a long hexadecimal string.  Other parts are weak:
an account name, a random-looking string or a service address says little by
itself.  They are joined by position, and a weak part counts only if a
complementary part lies within the same scope.  A random-looking string needs the
identifier or account that it would unlock: beside an address alone, most such
strings are long names.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import slices

ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")

ACCOUNT = re.compile(r"""(?ai:\b(?:user(?:name)?|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""")
RANDOM_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""(?ai:\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+)""")

# In the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "account", "random", "endpoint")
STRONG = KINDS[:3]
COMPLEMENTS = {"account": ("assign", "hex", "random"), "random": ("access", "account"),
               "endpoint": ("assign", "access", "hex")}
SCOPE = 200  # code points between two parts of one credential


def strong_spans(text: str) -> list[tuple[int, int, str]]:
    """Credentials by form alone, leftmost and without overlap within each kind."""
    out = []
    if "=" in text or ":" in text:
        out += [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        out += [(m.start(), m.end(), "access") for m in ACCESS_ID.finditer(text) if m.end() - m.start() >= 20]
    out += [(m.start(), m.end(), "hex") for m in HEX_STRING.finditer(text)]
    return out


def linked_spans(text: str, strong: list[tuple[int, int, str]], scope: int = SCOPE) -> list[tuple[int, int, str]]:
    """Weak parts with a complementary part at most ``scope`` code points away.

    Each kind's spans are sorted, so the neighbour that could reach a part is
    found by bisection, not by comparing all pairs.
    """
    weak = [(m.start(), m.end(), "random") for m in RANDOM_STRING.finditer(text)]
    if "://" in text:
        weak += [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    if "=" in text or ":" in text:
        weak += [(m.start(), m.end(), "account") for m in ACCOUNT.finditer(text)]
    taken = sorted(strong)
    reach, ends = 0, []
    for _, end, _ in taken:
        ends.append(reach := max(reach, end))
    starts = [s for s, _, _ in taken]

    def free(span):
        at = bisect_left(starts, span[1])
        return at == 0 or ends[at - 1] <= span[0]

    weak = [x for x in weak if free(x)]
    if not weak:
        return []
    by_kind: dict[str, list[tuple[int, int]]] = {}
    for s, e, kind in sorted(strong + weak):
        by_kind.setdefault(kind, []).append((s, e))  # no overlap within a kind, so the ends ascend too

    def near(s, e, kind):
        spans = by_kind.get(kind, [])
        at = bisect_right(spans, (e + scope, 0))
        return at > 0 and spans[at - 1][1] >= s - scope

    confirmed = {(s, e, kind) for s, e, kind in weak if any(near(s, e, other) for other in COMPLEMENTS[kind])}
    # An address also belongs to a random string that an identifier or account has confirmed.
    by_kind["random"] = sorted((s, e) for s, e, kind in confirmed if kind == "random")
    return [x for x in weak if x in confirmed or (x[2] == "endpoint" and near(x[0], x[1], "random"))]


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Every document's credentials: ``doc_id`` and ``spans`` of (kind, start, end, weak).

    Positions are code points, the end exclusive; spans are ordered by start, then
    kind.  Every input row gives one row; a null or empty text has no spans.  Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("weak", pa.bool_())])
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                strong = strong_spans(text)
                spans = sorted(strong + linked_spans(text, strong, scope), key=lambda x: (x[0], KINDS.index(x[2])))
                found.append([{"kind": k, "start": s, "end": e, "weak": k not in STRONG} for s, e, k in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,weak:boolean>>")
