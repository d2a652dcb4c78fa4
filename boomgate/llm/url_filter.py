"""URL filtering: explicit rules first, then a tree of path templates per host, learned from labelled URLs.

Numbers, identifiers and slugs in a path become wildcards. The tree is then built a level at a time: sibling branches
whose share of good pages can't be told apart merge into one branch ``*``, with everything below them, and only
those that differ keep their name. A template's purity is its share of good pages, smoothed towards its parent's,
and impure templates are blocked. All of it runs on URL counts per host and path shape, with built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.llm.quality import with_quality
from boomgate.operators.skew import salted_join, with_group_aggregates
from boomgate.storage.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

# Variable parts of a segment and their wildcards, in the order in which they are replaced.
_WILDCARD_PATTERNS = (
    (
        r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?<![0-9a-z])(?=[a-z]*+[0-9])[0-9a-z]{16,}+",
        "{id}",
    ),
    (r"^[^-.]++-[^-.]++-[^-.]++-[^.]++", "{slug}"),
    (r"[0-9]++", "{n}"),
)


class Rule(NamedTuple):
    """Fits ``host`` and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    # Deeper segments are not told apart: they share the template ``**``.
    levels: int = 6
    # A branch keeps its name if its share of good pages is this many standard errors from the typical sibling's.
    distinct_z: float = 3.0
    # A parent's purity counts as this many labelled pages of each child. It must be positive.
    smoothing: float = 5.0


@dataclass(frozen=True)
class TemplateTree:
    # One row per template: host, level (0 for the host itself), template, n_good, n_pages, purity.
    nodes: DataFrame
    levels: int
    # The purity of all labelled pages, which hosts without any inherit.
    prior: float


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), "://([^/?#]*+)([^?#]*+)", group
    )


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return _extract_url_part(url, 2)


def find_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct of ``rule`` and ``verdict`` for the longest rule that fits; of equally long ones, the first."""
    fitting = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule string, verdict string>"))


def normalize_path_segments(path: Column, levels: int) -> Column:
    """The non-empty segments of a path with their variable parts as wildcards, and ``**`` for any beyond ``levels``."""
    segments = F.array_remove(F.split(path, "/"), "")
    shaped = F.transform(
        F.slice(segments, 1, levels),
        lambda segment: reduce(
            lambda text, wildcard: F.regexp_replace(text, *wildcard),
            _WILDCARD_PATTERNS,
            segment,
        ),
    )
    return F.when(F.size(segments) > levels, F.array_append(shaped, "**")).otherwise(
        shaped
    )


def label_by_content(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Each fetched page's ``url``, and whether it is ``good``, for crawls that have no labels of their own.

    A page is good if its text passes the fixed quality limits and has fewer symbols than half its words.
    """
    text = F.regexp_replace(F.col(html).cast("string"), "<[^<>]*+>", " ")
    judged = with_quality(pages.select(F.col(url).alias("url"), text.alias("text")))
    return judged.selectExpr(
        "url", "NOT base_failed AND 2 * n_symbols < n_words AS good"
    )


def _smoothed_purity(settings: TreeSettings) -> Column:
    """A node's share of good pages, drawn towards that of the rest of its ``parent``, so that no page counts twice."""
    good = F.col("n_good")
    pages = F.col("n_pages")
    weight = F.col("parent.n_pages") + settings.smoothing
    elsewhere = (F.col("parent.purity") * weight - good) / (weight - pages)
    return (good + settings.smoothing * elsewhere) / (pages + settings.smoothing)


def _select_parent_stats(nodes: DataFrame, *key: str) -> DataFrame:
    return nodes.select(*key, F.struct("purity", "n_pages").alias("parent"))


def _page_count_aggregates() -> list[Column]:
    return [F.sum("n_good").alias("n_good"), F.sum("n_pages").alias("n_pages")]


def _segment_at_level(level: int) -> Column:
    """The segment at a level. A literal star is escaped, so that it can't pass for the merged branch."""
    return F.regexp_replace(F.get("shape", level - 1), r"^\*$", "%2A")


def _build_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """For each ``segment`` under each ``template``: its figures, and the ``child`` template that it joins.

    A two-proportion test compares each branch with the median one, which a single huge sibling can't drag along.
    """
    branches = paths.groupBy("host", "template", "segment").agg(
        *_page_count_aggregates(), F.min("parent").alias("parent")
    )
    family = {
        "siblings": F.count("*") - 1,
        "typical": -F.percentile_approx(-_smoothed_purity(settings), 0.5),
    }
    branches = with_group_aggregates(
        branches, ["host", "template"], family, spread_by="segment"
    )
    share = F.col("n_good") / F.col("n_pages")
    typical = F.col("typical")
    variance = (share + typical) * (1 - (share + typical) / 2) / F.col("n_pages")
    differs = (share - typical) ** 2 > settings.distinct_z**2 * variance
    name = F.when(differs | (F.col("siblings") == 0), F.col("segment")).otherwise("*")
    return branches.withColumn("child", F.concat_ws("/", "template", name)).drop(
        *family
    )


def fit_template_tree(
    labelled: DataFrame,
    settings: TreeSettings = TreeSettings(),
    *,
    url: str = "url",
    good: str = "good",
) -> TemplateTree:
    """Learn from all rows of a ``url`` and whether its page is ``good``. Rows without a label or a host are ignored.

    Nothing grows with a host but the number of rows: counts combine before each shuffle, and joins are salted.
    """
    scratch = Scratch(labelled.sparkSession)
    pages = labelled.select(
        extract_host(F.col(url)).alias("host"),
        normalize_path_segments(extract_path(F.col(url)), settings.levels).alias(
            "shape"
        ),
        F.col(good).cast("long").alias("n_good"),
    )
    counted = pages.groupBy("host", "shape").agg(
        F.sum("n_good").alias("n_good"), F.count("n_good").alias("n_pages")
    )
    paths = scratch.materialize(counted.filter("host <> '' AND n_pages > 0"))
    n_good, n_pages, deepest = (
        figure or 0
        for figure in paths.agg(
            *_page_count_aggregates(), F.max(F.size("shape"))
        ).first()
    )
    prior = (n_good + settings.smoothing) / (n_pages + settings.smoothing)
    levels = min(deepest, settings.levels)

    purity = (F.col("n_good") + settings.smoothing * prior) / (
        F.col("n_pages") + settings.smoothing
    )
    hosts = (
        paths.groupBy("host")
        .agg(*_page_count_aggregates())
        .withColumns({"purity": purity, "template": F.lit("")})
    )
    nodes = [hosts.withColumn("level", F.lit(0))]
    paths = salted_join(
        paths,
        _select_parent_stats(hosts, "host", "template"),
        ["host"],
        "inner",
        spread_by="shape",
    )
    for level in range(1, levels + 1):
        paths = scratch.materialize(
            paths.withColumn("segment", _segment_at_level(level)).filter(
                "segment IS NOT NULL"
            )
        )
        branches = scratch.materialize(_build_branches(paths, settings))
        children = branches.groupBy("host", "child").agg(
            *_page_count_aggregates(), F.min("parent").alias("parent")
        )
        children = children.withColumn("purity", _smoothed_purity(settings)).drop(
            "parent"
        )
        nodes.append(
            children.withColumnRenamed("child", "template").withColumn(
                "level", F.lit(level)
            )
        )
        keys = ["host", "template", "segment"]
        paths = salted_join(
            paths.drop("parent"),
            branches.select(*keys, "child"),
            keys,
            "inner",
            spread_by="shape",
        )
        parents = _select_parent_stats(children, "host", "child")
        paths = salted_join(
            paths, parents, ["host", "child"], "inner", spread_by="shape"
        )
        paths = paths.drop("template").withColumnRenamed("child", "template")
    return TemplateTree(
        scratch.materialize(reduce(DataFrame.unionByName, nodes)), levels, prior
    )


def _match_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Walk each host and shape down the tree as far as it leads, by a segment's own branch or else by ``*``."""
    scratch = Scratch(shapes.sparkSession)
    # The greatest such struct is the deepest node, and a named branch rather than the merged one.
    node = (
        "struct(level, NOT endswith(template, '/*') AS named, template, purity) AS node"
    )
    outside = {"level": F.lit(-1), "template": F.lit(""), "purity": F.lit(tree.prior)}
    walked = shapes.withColumns(outside).selectExpr("host", "shape", node)
    for level in range(tree.levels + 1):
        walked = scratch.materialize(walked)
        names = (
            F.array(_segment_at_level(level), F.lit("*"))
            if level
            else F.array(F.lit(None))
        )
        ways = F.transform(names, lambda name: F.concat_ws("/", "node.template", name))
        moving = walked.filter(
            (F.col("node.level") == level - 1) & (F.size("shape") >= level)
        )
        tried = moving.select("host", "shape", F.explode(ways).alias("template"))
        nodes = tree.nodes.filter(F.col("level") == level)
        found = salted_join(
            tried, nodes, ["host", "template"], "inner", spread_by="shape"
        )
        found = found.selectExpr("host", "shape", node)
        walked = (
            walked.union(found)
            .groupBy("host", "shape")
            .agg(F.max("node").alias("node"))
        )
    return scratch.materialize(
        walked.select("host", "shape", "node.template", "node.purity")
    )


def with_url_verdicts(
    rows: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    *,
    min_purity: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the fitting ``rule`` or null, the ``verdict``, and the ``template`` with its ``purity``.

    A rule's verdict comes first; otherwise a template below ``min_purity`` is blocked. A URL that leaves the tree gets
    the last template that it reached. Unknown hosts, and null or malformed URLs, whose host and path are empty, get
    the purity of all labelled pages. With no labels at all, only rules block.
    """
    located = rows.select(
        F.struct("*").alias("row"),
        extract_host(F.col(url)).alias("host"),
        extract_path(F.col(url)).alias("path"),
    ).withColumn("shape", normalize_path_segments(F.col("path"), tree.levels))
    routes = _match_templates(located.select("host", "shape").distinct(), tree)
    judged = salted_join(located, routes, ["host", "shape"], "inner", spread_by="path")
    ruled = find_matching_rule(F.col("host"), F.col("path"), rules)
    added = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": ruled["rule"],
        "verdict": F.coalesce(
            ruled["verdict"],
            F.when(F.col("purity") < min_purity, BLOCK).otherwise(ALLOW),
        ),
        "template": F.col("template"),
        "purity": F.col("purity"),
    }
    kept = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in added
    ]
    return judged.select(*kept, *[column.alias(name) for name, column in added.items()])
