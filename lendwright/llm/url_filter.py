"""URL filtering with allow and block rules on host and path.

Rules are compiled into a trie that is broadcast to the executors. Its edges are host labels, from
the top-level domain down, followed by path segments. A single traversal finds the longest matching
rule for a URL, regardless of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.frames import (
    iter_row_chunks,
    map_texts,
    with_struct_fields,
    temp_column_name,
)
from lendwright.session import materialize

ALLOW, BLOCK = "allow", "block"

# Approximate size of the rules in one trie, in characters (roughly 200,000 rules).
TRIE_CHARACTERS = 16 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Matches compare field by field, so precedence is longest host, then longest path, then `block`.
_MATCH_TYPE = "struct<labels: int, path_length: int, verdict: string, rule: string>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "labels": pa.int32(),
        "path_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
RuleMatch = tuple[int, int, str, str]


class RuleTrie:
    """A trie of URL rules with integer node ids. Host edges start with `.`; path edges end in `/`."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        # The text after the last slash of a rule's path is prefix-matched against the URL segment.
        self._endings: dict[tuple[int, str], RuleMatch] = {}
        self._ending_lengths: dict[int, tuple[int, ...]] = {}
        for host, path, verdict in rules:
            labels = _label_edges(host)
            *segments, prefix = path.split("/")
            node = 0
            for edge in [*labels, *(f"{segment}/" for segment in segments)]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            match = (len(labels), len(path), verdict, host + path)
            self._endings[node, prefix] = max(
                match, self._endings.get((node, prefix), match)
            )
            self._ending_lengths[node] = tuple(
                {*self._ending_lengths.get(node, ()), len(prefix)}
            )

    def longest_fit(self, host: str, path: str) -> RuleMatch | None:
        host_nodes, node = [], 0
        for edge in _label_edges(host):
            if (node := self._children.get((node, edge))) is None:
                break
            host_nodes.append(node)
        segments = path.split("/")
        for node in reversed(host_nodes):
            if matches := self._path_fits(node, segments):
                return max(matches)
        return None

    def _path_fits(self, node: int, segments: list[str]) -> list[RuleMatch]:
        matches = []
        for segment in segments:
            for length in self._ending_lengths.get(node, ()):
                if match := self._endings.get((node, segment[:length])):
                    matches.append(match)
            if (node := self._children.get((node, f"{segment}/"))) is None:
                break
        return matches


def build_url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a rules DataFrame from entries such as `example.org` or `example.org/private/`."""
    rules = [(*_split_host_path(entry), ALLOW) for entry in allow]
    rules += [(*_split_host_path(entry), BLOCK) for entry in block]
    columns = dict(
        zip(("host", "path", "verdict"), zip(*rules) if rules else ([], [], []))
    )
    return spark.createDataFrame(
        pa.table(columns), "host string, path string, verdict string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_characters: int = TRIE_CHARACTERS,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?`, `#` or the end, with ASCII letters
    lowercased; it includes any port or user name. The path runs from there to `?`, `#` or the end.
    Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null path is treated as empty. Precedence is longest host,
    then longest path, then `block`. Unmatched URLs get a null rule and the `default` verdict. Rules
    without a host or verdict are ignored; a verdict other than allow or block raises `ValueError`.

    Rule sets larger than `trie_characters` are split into multiple tries, each requiring a pass
    over `pages`.
    """
    rules = rules.select(
        _lower_case(F.col("host")), F.coalesce("path", F.lit("")), F.col("verdict")
    ).toDF("host", "path", "verdict")
    rules = rules.filter((F.col("host") != "") & F.isnotnull("verdict"))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _lower_case(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)

    match_col = temp_column_name()
    for chunk_idx, chunk in enumerate(iter_row_chunks(rules, trie_characters)):
        if invalid := {default, *(rule.verdict for rule in chunk)} - {ALLOW, BLOCK}:
            raise ValueError(
                f"verdicts must be {ALLOW} or {BLOCK}, not {sorted(invalid)}"
            )
        trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(chunk))
        match = map_texts(
            partial(_match_rules, trie), _MATCH_TYPE, F.concat(host, path)
        )
        if chunk_idx:
            pages = materialize(pages)
            match = F.greatest(match_col, match)
        pages = pages.withColumn(match_col, match)

    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    fields = {
        "host": host,
        "path": path,
        "rule": F.col(match_col)["rule"],
        "verdict": verdict,
    }
    return with_struct_fields(
        pages, F.struct(*(v.alias(name) for name, v in fields.items()))
    ).drop(match_col)


def _match_rules(trie: Broadcast, addresses: pa.Array) -> pa.Array:
    find_match = trie.value.longest_fit
    return pa.array(
        [find_match(*_split_host_path(text)) for text in addresses.to_pylist()],
        _MATCH_ARROW_TYPE,
    )


def _split_host_path(address: str) -> tuple[str, str]:
    host, slash, rest = address.partition("/")
    return host, slash + rest


def _label_edges(host: str) -> list[str]:
    return [f".{label}" for label in reversed(host.split("."))]


def _lower_case(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
