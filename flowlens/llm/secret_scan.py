"""Find credentials in texts and tell live-looking ones from widely copied examples.

Patterns alone cannot tell a documentation sample from a real key. A sample is copied from owner to
owner; a real key stays with the one it belongs to. So each candidate is hashed, the hashes are
counted by distinct owner and repository over the whole corpus, and a candidate seen with
`COPIED_OWNERS` owners or more is an example.

Defined cases: a null text counts as empty; an unknown owner counts as one owner of its own; rows
that repeat a document are scanned each; an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import fresh_name, saved

COPIED_OWNERS = 3
KINDS = ("assign", "access", "hex", "token")
"""Kinds of span, in the order in which spans that start together are listed."""

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9_+/-]{20,}")
_TOKEN_BITS = 3.5

_SPAN = "struct<start:int,kind:int,end:int,secret:string>"
_FOUND = f"n_assign long, n_access long, n_hex long, base_sha256 string, found array<{_SPAN}>"


def _looks_random(word: str) -> bool:
    """Letters and digits mixed, with at least `_TOKEN_BITS` bits of entropy a character."""
    if not (re.search(r"[0-9]", word) and re.search(r"[A-Za-z]", word)):
        return False
    shares = [word.count(c) / len(word) for c in set(word)]
    return -sum(p * math.log2(p) for p in shares) >= _TOKEN_BITS


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, secret) of every candidate, by start and kind; offsets in code points.

    The first three kinds are fixed patterns. The fourth adds random-looking words that none of them
    covers; whether such a word is reported depends on who else has it.
    """
    spans = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    words = [(m.start(), 3, m.end(), m[0]) for m in _TOKEN.finditer(text) if _looks_random(m[0])]
    spans.sort()
    starts, reach = [s[0] for s in spans], list(itertools.accumulate((s[2] for s in spans), max, initial=0))
    # A word is free if the spans that start before its end all end before it.
    return sorted(spans + [w for w in words if reach[bisect.bisect_left(starts, w[2])] <= w[0]])


def _listed(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end, _ in spans)


def _find(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        spans = find_spans(text)
        base = [s for s in spans if s[1] < 3]
        counts = [sum(s[1] == k for s in base) for k in range(3)]
        found = [{"start": a, "kind": k, "end": b, "secret": hashlib.sha256(x.encode()).hexdigest()[:32]} for a, k, b, x in spans]
        out.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), found))
    return pd.DataFrame(out, columns=["n_assign", "n_access", "n_hex", "base_sha256", "found"])


def scan(docs: DataFrame, out: str, text: str = "text", owner: str = "source", repository: str = "source", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of `docs` (all by default) and a struct column `out` with what its text holds.

    The struct has n_assign, n_access, n_hex, base_sha256 and `secrets`, an array of (start, kind, end,
    live, owners, repositories) by start, the last two saying how widely the secret is copied.
    Fixed-pattern spans are always listed; an added word only if it looks live.
    """
    keep = docs.columns if keep is None else keep
    find = F.pandas_udf(_find, _FOUND)
    found = docs.select(
        *(F.col(f"`{c}`").alias(f"keep{i}") for i, c in enumerate(keep)),
        F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        find(F.coalesce(F.col(text), F.lit(""))).alias("scan"),
    )
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = found.where(F.size("scan.found") > 0).select("row", "owner", "repository", F.explode("scan.found").alias("s"))
    spans = spans.select("row", "owner", "repository", "s.*")
    # Count owners from distinct (secret, owner, repository) rows, so a secret that one source repeats
    # a million times weighs one row.
    spread = spans.select("secret", "owner", "repository").distinct().groupBy("secret", "owner").agg(F.count("*").alias("n"))
    spread = spread.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = spans.join(spread, "secret").withColumn("live", F.col("owners") < COPIED_OWNERS)
    judged = judged.where((F.col("kind") < 3) | F.col("live"))
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live", "owners", "repositories"))).alias("secrets"))
    fields = [F.col(f"scan.{c}").alias(c) for c in ("n_assign", "n_access", "n_hex", "base_sha256")]
    return found.join(listed, "row", "left").select(
        *(F.col(f"keep{i}").alias(c) for i, c in enumerate(keep)), F.struct(*fields, "secrets").alias(out)
    )


def span_list(secrets: str) -> F.Column:
    """The spans of a `secrets` column as text: kind:start:end, comma-joined; empty for none."""
    kinds = F.array(*map(F.lit, KINDS))
    one = F.transform(F.col(secrets), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    return F.coalesce(F.array_join(one, ","), F.lit(""))


def redact(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """`docs` with every live-looking secret replaced by `mark`; examples and all other text stay."""
    hits = fresh_name(docs, "hits")
    scanned = scan(docs, hits, text, owner, repository)
    live = F.filter(f"{hits}.secrets", lambda s: s["live"])
    source = F.col(text)
    # Walk the spans by start, copying the text between them; overlapping spans share one mark.
    walked = F.aggregate(
        live,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.when(
            s["start"] >= done["at"],
            F.struct(
                F.concat(done["out"], F.substring(source, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)).alias("out"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at"))),
        lambda done: F.concat(done["out"], F.substring(source, done["at"] + 1, F.length(source))),
    )
    clean = F.when(F.size(live) > 0, walked).otherwise(source)
    return scanned.select(*(clean.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))
