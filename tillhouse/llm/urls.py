"""URL classification by explicit rules, falling back to a tree of path templates learnt for each host.

The tree grows by one split per iteration, for all hosts at once. Numbers and long hexadecimal ids in a segment
are first replaced with placeholders. A branch then keeps its literal segment only if its rate of bad URLs differs
significantly from its siblings'; the others are merged into one wildcard, ``*``. A template's *purity*
is the fraction of its labelled URLs that are bad, smoothed towards its parent's purity.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.functions import col

from tillhouse.llm.staging import StageFn, staged, workspace
from tillhouse.llm.texts import sanitize_text, unique_column_name, with_struct_fields
from tillhouse.operators.joins import skew_aware_join

BLOCK_PURITY = 0.6
# Weight of the parent's purity in smoothing, as a pseudo-count of labelled URLs.
PRIOR_WEIGHT = 4
# Minimum URL count, and z-score against its siblings, for a branch to keep its literal segment.
MIN_BRANCH_URLS, MIN_Z_SCORE = 3, 2.5

_COUNT_COLUMNS = ("urls", "labelled", "bad")
_LEVEL_KEY = ["node", "depth"]


class UrlRule(NamedTuple):
    """A ``verdict`` for the paths that start with ``path``, on a lower-case ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if no match."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _path_shape(path: Column) -> Column:
    """Split a path into segments, replacing hexadecimal ids and numbers with placeholders."""
    path = regexp_replace(
        path,
        r"(?<![\w-])(?=[a-fA-F-]*\d)(?=[\d-]*[a-fA-F])[\da-fA-F-]{16,}+(?!\w)",
        "{id}",
    )
    return split(btrim(regexp_replace(path, r"\d+", "{n}"), lit("/")), "/+")


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule, or null. Ties go to the longer host, and then to ``block``."""
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, no_match)


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _smoothed_purity(parent_purity: Column, node: Column) -> Column:
    return (node["node_bad"] + PRIOR_WEIGHT * parent_purity) / (
        node["node_labelled"] + PRIOR_WEIGHT
    )


def _explode_remaining_steps(shapes: DataFrame, stage: StageFn) -> DataFrame:
    """Return one row per shape and remaining depth, with its template ``step``, assuming no earlier split."""
    depths = sequence("depth", "last_depth")
    remaining = transform(
        depths,
        lambda depth: struct(
            depth.alias("depth"), get("shape", depth).alias("segment")
        ),
    )
    shapes = shapes.withColumn("node", unhex(sha2(concat("host", "template"), 256)))
    steps = shapes.select("id", "node", *_COUNT_COLUMNS, inline(remaining))
    branch_key = [*_LEVEL_KEY, "segment"]
    parents = stage(steps.groupBy(*_LEVEL_KEY).agg(*_sum_counts("node_")))
    branches = skew_aware_join(
        steps.groupBy(*branch_key).agg(*_sum_counts()), parents, _LEVEL_KEY, "segment"
    )
    # Two-proportion z-test of each branch against its siblings, rearranged to avoid dividing by the variance.
    bad_rate = try_divide("node_bad", "node_labelled")
    share = try_divide("labelled", "node_labelled")
    residual = col("bad") - bad_rate * col("labelled")
    variance = col("labelled") * bad_rate * (1 - bad_rate) * (1 - share)
    is_significant = (variance > 0) & (residual**2 >= MIN_Z_SCORE**2 * variance)
    literals = branches.filter(
        (col("urls") >= MIN_BRANCH_URLS)
        & (is_significant | (col("urls") == col("node_urls")))
    )
    steps = skew_aware_join(
        steps,
        stage(literals.select(*branch_key, col("segment").alias("name"))),
        branch_key,
        "id",
    )
    step = when(
        col("segment") != "", concat(lit("/"), coalesce("name", lit("*")))
    ).otherwise("")
    return steps.withColumn("step", step)


def _extend_templates(shapes: DataFrame, stage: StageFn) -> DataFrame:
    """Extend each template with segments or wildcards, up to and including the first depth where its shapes diverge.

    Before that split a node only loses the paths that end, so all those depths can be tested in one pass.
    """
    steps = _explode_remaining_steps(shapes, stage)
    child_key = [*_LEVEL_KEY, "step"]
    children = stage(
        steps.groupBy(*child_key).agg(
            *_sum_counts("node_"), (count("segment") > 0).alias("goes_on")
        )
    )
    child_counts = children.filter("goes_on").groupBy(*_LEVEL_KEY).count()
    splits = stage(
        child_counts.filter(col("count") > 1)
        .groupBy("node")
        .agg(F.min("depth").alias("fork"))
    )
    steps = skew_aware_join(steps, splits, ["node"], "id").filter(
        isnull("fork") | (col("depth") <= col("fork"))
    )
    sorted_steps = sort_array(
        collect_list(struct("depth", "step", "node_labelled", "node_bad"))
    )
    routes = (
        skew_aware_join(steps, children, child_key, "id")
        .groupBy("id")
        .agg(sorted_steps.alias("route"))
    )
    updated_columns = {
        "template": concat("template", array_join("route.step", "")),
        "purity": aggregate("route", "purity", _smoothed_purity),
        "depth": col("depth") + size("route"),
    }
    return stage(shapes.join(routes, "id").withColumns(updated_columns).drop("route"))


def learn_templates(urls: DataFrame) -> DataFrame:
    """Learn a ``template`` and ``purity`` for each ``host`` and path ``shape`` from the ``url`` and ``bad`` columns."""
    url = sanitize_text("url")
    is_bad = col("bad").cast("boolean")
    counts = [
        count("*").alias("urls"),
        count(is_bad).alias("labelled"),
        count_if(is_bad).alias("bad"),
    ]
    with workspace(urls.sparkSession) as stage:
        shapes = urls.groupBy(
            extract_host(url).alias("host"),
            _path_shape(extract_path(url)).alias("shape"),
        ).agg(*counts)
        shapes = stage(shapes.withColumn("id", monotonically_increasing_id()))
        max_depth, bad_rate = shapes.agg(
            F.max(size("shape")), try_divide(F.sum("bad"), F.sum("labelled"))
        ).first()
        root_columns = {
            "template": lit(""),
            # Cap the prior at 0.5 so that unlabelled hosts are allowed by default, even in a mostly bad crawl.
            "purity": _smoothed_purity(
                lit(min(bad_rate or 0.0, 0.5)), struct("node_labelled", "node_bad")
            ),
            "depth": lit(0),
            "last_depth": least(size("shape"), lit((max_depth or 0) - 1)),
        }
        hosts = stage(shapes.groupBy("host").agg(*_sum_counts("node_")))
        shapes = (
            skew_aware_join(shapes, hosts, ["host"], "id")
            .withColumns(root_columns)
            .drop(*hosts.columns[1:])
        )
        completed, is_complete = shapes.limit(0), col("depth") > col("last_depth")
        while not shapes.isEmpty():
            shapes = _extend_templates(shapes, stage)
            completed, shapes = completed.unionByName(
                shapes.filter(is_complete)
            ), shapes.filter(~is_complete)
        return staged(completed.select("host", "shape", "template", "purity"))


def classify_urls(
    urls: DataFrame, rules: Sequence[UrlRule] = (), block_purity: float = BLOCK_PURITY
) -> DataFrame:
    """Assign each ``url`` a ``verdict`` of ``allow`` or ``block``, learning from the rows where ``bad`` is not null.

    The longest matching rule applies; ties go to the longer host, and then to ``block``. If no rule matches, the
    URL is blocked when its template's purity is at least ``block_purity``. Long URLs are not truncated.
    Adds ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``, replacing any existing
    columns with those names. URLs that are null or lack ``://`` have an empty host and path, and are
    classified as one group. Duplicate rows are each counted. Empty input returns no rows.
    """
    host = extract_host(sanitize_text("url"))
    path = extract_path(sanitize_text("url"))
    join_key = unique_column_name(urls, "_shape")
    template_col = unique_column_name(urls, "_learnt")
    templates = learn_templates(urls).select(
        struct("host", "shape").alias(join_key),
        struct("template", "purity").alias(template_col),
    )
    keyed = urls.withColumn(
        join_key, struct(host.alias("host"), _path_shape(path).alias("shape"))
    )
    joined = skew_aware_join(keyed, templates, [join_key], "url").withColumns(
        {"host": col(join_key)["host"], "path": path}
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    purity = col(template_col)["purity"]
    classification = struct(
        rule["name"].alias("rule"),
        coalesce(
            rule["verdict"], when(purity >= block_purity, "block").otherwise("allow")
        ).alias("verdict"),
        col(template_col)["template"].alias("template"),
        purity.alias("purity"),
    )
    return with_struct_fields(joined, classification).drop(join_key, template_col)
