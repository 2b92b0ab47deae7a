"""Line dedup: lines that many sites share are boilerplate and are removed.

How far a line spreads is the number of distinct sites that have it.  One
HyperLogLog sketch per line hash estimates that number; sketches merge in
partial aggregates, so a line that is in every document costs one sketch per
task.  Lines whose estimate is near the threshold are counted exactly.

A copied document takes all its lines to other sites, and they would all pass
for boilerplate.  So the lines found are counted again, with one site for each
group of documents that are copies or near copies of each other.

In a large table, ordinary short lines such as "And." are on many sites by
chance.  So a line must also be in many more documents than one would expect
from the number of lines of its length and from how often its words occur
elsewhere.  A line without letters or digits has no such expectation.

Lines are compared without white space at their ends; blank lines always stay.
A null site counts for nothing, a null text stays null, and a repeated row is
cleaned like the first.  A document keeps its row even if no line is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.jaccard_join import link_documents
from pricelake.llm.tables import read_table, small_side, stored

MIN_SITES = 10
# Times the expected number of documents.  Words are not spread evenly over languages and lengths of lines,
# so ordinary lines reach a few times that number.
ABOVE_CHANCE = 30
TEXTS = 500  # texts split into words at once
SKETCH_BITS = 12
# Four standard errors of a sketch with 2**12 registers.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, r"^[ \t-\r]+|[ \t-\r]+$", ""))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    lines = docs.select("doc_id", F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("text"))
    return lines.where(F.col("text").rlike(r"[^ \t-\r]")).select("doc_id", "site", "text", line_hash(F.col("text")).alias("line"))


def estimated_spread(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (``line``) and estimated ``sites`` of the lines that at least ``min_sites`` distinct sites may have."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    return stored(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")


def boilerplate(spread: DataFrame, lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of the lines that at least ``min_sites`` distinct sites have.

    ``spread`` comes from ``estimated_spread``; ``lines`` holds all places of its lines.
    """
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = lines.join(small_side(near), "line").select("line", "site").where("site IS NOT NULL").distinct()
    exact = exact.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    return spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line").unionByName(exact)


def one_site_per_group(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """``line`` and ``site`` of the first document that has the line, in each group of near copies.  One row is one group.

    ``hits`` has ``doc_id``, ``site`` and ``line``; only documents in it are compared.
    """
    ids = stored(hits.select("doc_id").distinct(), "documents-with-spread-lines")
    groups = link_documents(docs.join(small_side(ids), "doc_id", "left_semi")).select("doc_id", "component_id").distinct()
    named = hits.where("site IS NOT NULL").join(small_side(stored(groups, "copy-groups")), "doc_id")
    return named.groupBy("line", "component_id").agg(F.min_by("site", "doc_id").alias("site")).select("line", "site")


def _words(lines: pa.Array) -> pa.ListArray:
    """The words of each line in small letters; empty ones may stand at its ends."""
    return pc.split_pattern_regex(pc.utf8_lower(lines), r"[^\pL\pM\pN]+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each ``word`` occurs, and under a null word, how many lines have ``size`` words."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            lines = pc.split_pattern(batch["text"].slice(start, TEXTS), "\n").flatten()
            words = _words(lines)
            real = pc.not_equal(words.flatten(), "")
            used = pc.list_parent_indices(words).filter(real)
            found = words.flatten().filter(real).value_counts()
            sizes = used.value_counts().field("counts").value_counts()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([found.field("values"), pa.nulls(len(sizes), pa.string())]),
                    pa.concat_arrays([pa.nulls(len(found), pa.int64()), sizes.field("values")]),
                    pa.concat_arrays([found.field("counts"), sizes.field("counts")]),
                ],
                ["word", "size", "n"],
            )


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [[w for w in line if w] for line in _words(batch["text"]).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["line"], batch["places"], pa.array(words, pa.list_(pa.string()))], ["line", "places", "words"])


def expected_documents(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``line`` and ``expected``: how many documents would have the line if words fell into lines at random.

    ``lines`` has ``line``, its ``text`` and ``places``, the number of times that
    it occurs in ``docs``; its words there don't count.  Lines without words are left out.
    """
    split = lines.select("line", "places", "text").mapInArrow(_split_lines, "line bigint, places bigint, words array<string>")
    split = stored(split.select("line", "places", F.size("words").cast("long").alias("size"), F.explode("words").alias("word")), "line-words")
    counts = docs.select("text").mapInArrow(_count_words, "word string, size bigint, n bigint")
    # Of all words, only those of the given lines go on, before any shuffle if they are few.
    wanted = stored(split.select(F.col("word").alias("wanted")).distinct().union(docs.sparkSession.sql("SELECT string(null)")), "words-of-lines")
    counts = counts.join(small_side(wanted), F.col("word").eqNullSafe(F.col("wanted")), "left_semi")
    counts = stored(counts.groupBy("word", "size").agg(F.sum("n").alias("n")), "word-counts")
    sizes = counts.where("word IS NULL").select("size", F.col("n").alias("n_lines"))
    total = sizes.agg(F.sum(F.col("size") * F.col("n_lines"))).first()[0] or 1
    words = split.groupBy("line", "places", "size", "word").agg(F.count("*").alias("times"))
    words = words.join(counts.where("word IS NOT NULL").select("word", "n"), "word")
    elsewhere = F.col("n") - F.col("places") * F.col("times")
    chance = F.when(elsewhere > 0, F.col("times") * F.log(elsewhere / total)).otherwise(float("-inf"))
    words = words.groupBy("line", "size").agg(F.sum(chance).alias("chance"))
    return words.join(sizes, "size").select("line", (F.col("n_lines") * F.exp("chance")).alias("expected"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source", count: str | None = "n_removed") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and the number of lines cut in the column ``count``.

    All other columns come back unchanged, whatever their names.  One named like
    ``count`` is replaced; without a ``count``, ``docs`` keeps exactly its own columns.
    """
    lines = _lines(docs, site)
    spread = estimated_spread(lines, min_sites)
    places = stored(lines.join(small_side(spread.select("line")), "line"), "spread-line-places")
    hits = places.join(small_side(stored(boilerplate(spread, places, min_sites), "spread-lines")), "line")
    sites = stored(one_site_per_group(hits, docs), "line-sites")
    wide = stored(boilerplate(estimated_spread(sites, min_sites), sites, min_sites), "wide-lines")
    known = hits.join(small_side(wide), "line").groupBy("line").agg(F.min("text").alias("text"), F.count("*").alias("places"))
    expected = expected_documents(stored(known, "wide-line-texts"), docs)
    found = sites.join(small_side(wide), "line").groupBy("line").agg(F.count("*").alias("found"))
    common = found.join(expected, "line", "left").where(F.col("found") > ABOVE_CHANCE * F.coalesce("expected", F.lit(0.0)))
    common = stored(common.select("line"), "boilerplate")
    # A document's own boilerplate lines, each once: only documents that have any appear.
    hits = hits.join(small_side(common), "line").groupBy("doc_id").agg(F.collect_set("line").alias("cut"))
    rows = docs.select("doc_id", F.struct("*").alias("row"), F.split("text", "\n").alias("lines"))
    left = F.filter("lines", lambda line: ~(line.rlike(r"[^ \t-\r]") & F.array_contains("cut", line_hash(line))))
    rows = rows.join(hits, "doc_id", "left").withColumn("left", F.when(F.col("cut").isNotNull(), left))
    kept = [
        F.coalesce(F.array_join("left", "\n"), F.col("row")["text"]).alias(c) if c == "text" else F.col("row")[c].alias(c)
        for c in docs.columns
        if c != count
    ]
    removed = F.when(F.col("left").isNotNull(), F.size("lines") - F.size("left")).otherwise(0)
    return rows.select(*kept, *([removed.alias(count)] if count else []))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten sources share, other than by chance or by copying whole documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "n_removed", "text")
