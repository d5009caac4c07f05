"""Allow or block addresses by rules, and by path templates learned from pages.

Rules decide first. Addresses that no rule fits are judged by the templates of their
host. A template is a path whose variable segments (numbers, names of single pages) are
wildcards. Every page counts as harmful or not by its own text, whether a rule decides
its address or not. Sibling branches of a host's paths whose counts are alike become one
template, and a template is blocked if nearly all its pages are harmful. Templates with
few pages lean on their host, and hosts on all pages.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.html_text import page_text
from tripcast.llm.tables import saved
from tripcast.llm.text_hashing import chunks
from tripcast.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity

# (verdict, host and path that addresses must begin with); the longest fitting rule wins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# A segment stays in a template if at least this share of its host's addresses has it in that place.
KEPT_SHARE = 0.02
# Sibling branches whose shares are this many standard errors apart or closer are merged.
SIMILAR = 2.0
# Labels that the next higher level counts as.
PRIOR_LABELS = 10.0
BLOCKED_FROM = 0.8


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of an address; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule for an address as (verdict, rule), else null. Meant for up to some hundred rules."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fit = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        fits.append(F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def _templates(rows: DataFrame) -> DataFrame:
    """Distinct (host, path) with the path's template: rare segments and those with digits become ``*``."""
    places = rows.groupBy("host", "path").count().select("host", "path", "count", F.posexplode(F.split("path", "/")).alias("place", "segment"))
    places = places.withColumn("segment", F.when(F.col("segment").rlike("[0-9]"), "*").otherwise(F.col("segment")))
    hosts = places.where("place = 0").groupBy("host").agg(F.sum("count").alias("all"))
    common = places.groupBy("host", "place", "segment").agg(F.sum("count").alias("here")).join(hosts, "host")
    common = common.where(F.col("here") >= KEPT_SHARE * F.col("all")).select("host", "place", "segment", F.col("segment").alias("kept"))
    return (
        places.join(common, ["host", "place", "segment"], "left")
        .groupBy("host", "path")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("kept", F.lit("*")).alias("name")))).alias("parts"))
        .select("host", "path", F.array_join("parts.name", "/").alias("template"))
    )


def _alike(counts: dict[str, tuple[int, int]]) -> dict[str, str]:
    """New name of each sibling branch, from its (labelled, blocked) pages; merged ones share a name.

    The two closest neighbours in order of their blocked share are merged first. Branches
    without labelled pages stay as they are.
    """
    known = sorted((name for name, (n, _) in counts.items() if n), key=lambda name: (counts[name][1] / counts[name][0], name))
    groups = [([name], *counts[name]) for name in known]
    while len(groups) > 1:
        n, bad = (np.array([g[i] for g in groups], float) for i in (1, 2))
        both = (bad[1:] + bad[:-1]) / (n[1:] + n[:-1])
        error = np.sqrt(both * (1 - both) * (1 / n[1:] + 1 / n[:-1]))
        apart = np.diff(bad / n) / np.maximum(error, 1e-12)
        at = int(np.argmin(apart))
        if apart[at] > SIMILAR:
            break
        groups[at : at + 2] = [tuple(a + b for a, b in zip(*groups[at : at + 2], strict=True))]
    return {name: name for name in counts} | {name: "|".join(sorted(names)) for names, _, _ in groups for name in names}


def merge_siblings(branches: pd.DataFrame) -> pd.DataFrame:
    """Add ``merged`` to one host's templates (host, template, n, bad), from the first segment on."""
    paths = [template.split("/") for template in branches["template"]]
    counts = list(zip(branches["n"].tolist(), branches["bad"].tolist(), strict=True))
    waiting = [(0, list(range(len(paths))))]
    while waiting:
        place, rows = waiting.pop()
        children: dict[str, list[int]] = {}
        for row in rows:
            if place < len(paths[row]):
                children.setdefault(paths[row][place], []).append(row)
        names = _alike({name: (sum(counts[r][0] for r in own), sum(counts[r][1] for r in own)) for name, own in children.items()})
        together: dict[str, list[int]] = {}
        for name, own in children.items():
            together.setdefault(names[name], []).extend(own)
        for name, own in together.items():
            for row in own:
                paths[row][place] = name
            waiting.append((place + 1, own))
    return branches.assign(merged=["/".join(path) for path in paths])


def _block_shares(rows: DataFrame) -> DataFrame:
    """Merged template and its smoothed share of blocked labels, per (host, template)."""
    branches = rows.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    # A host's rows are its few distinct templates with their counts, not its pages.
    branches = saved(branches.groupBy("host").applyInPandas(merge_siblings, "host string, template string, n long, bad long, merged string"), "branches")
    hosts = branches.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    total = hosts.agg(F.sum("host_n").alias("all_n"), F.sum("host_bad").alias("all_bad"))
    overall = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    host = (F.col("host_bad") + PRIOR_LABELS * overall) / (F.col("host_n") + PRIOR_LABELS)
    merged = branches.groupBy("host", "merged").agg(F.sum("n").alias("merged_n"), F.sum("bad").alias("merged_bad"))
    own = (F.col("merged_bad") + PRIOR_LABELS * F.col("host_share")) / (F.col("merged_n") + PRIOR_LABELS)
    return (
        branches.join(merged, ["host", "merged"])
        .join(hosts.join(F.broadcast(total)).select("host", host.alias("host_share")), "host")
        .select("host", "template", "merged", own.alias("block_share"))
    )


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict for each row of ``pages`` (page_id, url, and ``harmful`` if known).

    Templates are learned from ``harmful``, a verdict on the page itself. Where it is null
    or the column is missing, what a rule says about the address counts instead.

    Return page_id, host, path, rule (null if none fits), verdict (allow or block),
    template and block_share. Merged segments of a template stand side by side, as in
    ``/de|en/*``. A null address, or one without ``://``, has an empty host and path, which
    are judged like any other.
    """
    host, path = address_parts(F.coalesce("url", F.lit("")))
    harmful = F.col("harmful") if "harmful" in pages.columns else F.lit(None).cast("boolean")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), harmful.alias("harmful"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    label = F.coalesce("harmful", F.col("fit.verdict") == "block")
    rows = rows.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("decided"), label.alias("label"))
    templates = _templates(rows)
    counts = rows.groupBy("host", "path").agg(F.count("label").alias("labelled"), F.count(F.when(F.col("label"), 1)).alias("blocked"))
    shares = _block_shares(counts.join(templates, ["host", "path"]))
    judged = templates.join(shares, ["host", "template"]).select("host", "path", F.col("merged").alias("template"), "block_share")
    learned = F.when(F.col("block_share") >= BLOCKED_FROM, "block").otherwise("allow")
    return rows.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "template", "block_share"
    )


def _page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, pages in chunks(batch.column("html")):
            part = batch.slice(at, len(pages))
            texts = pa.array(map(page_text, pages.to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])


def judge_texts(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return page_id, url and ``harmful`` for each row of ``pages`` (page_id, url, html).

    A page is harmful if its text is toxic, as learned from the labelled ``docs``. It is
    null for pages without text, and for all if no document is labelled.
    """
    weights = fit_toxicity(docs, labels)
    texts = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(_page_texts, "page_id long, url string, text string")
    harmful = F.when((F.col("text") != "") & F.lit(bool(weights)), F.col("toxicity") >= TOXIC_FROM)
    return score_toxicity(texts, weights).select("page_id", "url", harmful.alias("harmful"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the addresses of all stored pages, with templates learned from the pages' texts."""
    pages, docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("pages", "documents", "labels"))
    return judge_addresses(saved(judge_texts(pages, docs, labels), "judged_texts"))
