"""Dropping lines that documents share, such as licence notes, up to their variable fields.

Lines are sorted into a tree of fixed depth: by their number of words, then by their first words,
numbers aside. The lines of a leaf are grouped, once as a whole and once by each of several subsets
of their places: a subset without variable fields brings the lines of one template together, whatever
else is in the leaf. Each group is a candidate for one template, which has at every place the word that
most of its lines have, or a variable field where no word has a majority. Lines whose template recurs in enough documents are dropped from all of them. A line that recurs as it is
(numbers aside) is a template without variable words, however short it is.

Long lines are passages of their own: they recur from two documents on, and one document keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, let, saved, stored

#: First words that, with the number of words, lead to a leaf.
LEADING_WORDS = 3
#: Documents with different texts in which a template must occur to be dropped.
MIN_DOCUMENTS = 5
#: Words from which a line is long: it recurs from two documents on, and one of them keeps it.
LONG_WORDS = 50
#: Share of a line's words that must be as in the template.
SIMILARITY = 0.8
#: Subsets of one kind by which a line is grouped at most.
MOST_SUBSETS = 16


def _masked(line: Column) -> Column:
    """Numbers are variable fields, except in lines of one or two words without letters: there they are all there is."""
    return F.when(line.rlike(r"\p{L}|^ *+[^ ]++ ++[^ ]++ ++[^ ]"), F.regexp_replace(line, r"[0-9]+", "0")).otherwise(line)


def _words(line: Column) -> Column:
    return F.split(F.trim(line), " ")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _groups(leaf: Column, words: Column) -> Column:
    """The groups of a line: its leaf, and its leaf with the words at every second, fourth and k-th place.

    ``k`` is one more than the variable fields that a template of this length can have, so one of
    the ``k`` subsets has none. Of very long lines, only the first subsets are used.
    """
    k = F.floor(F.size(words) * (1 - SIMILARITY) + 1e-9).cast("int") + 1
    steps = F.array_distinct(F.array(F.least(F.lit(2), k), F.least(F.lit(4), k), k))

    def subsets(step: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.least(step, F.lit(MOST_SUBSETS)) - 1), lambda first: F.xxhash64(
            leaf, step, first, F.transform(F.sequence(first, F.size(words) - 1, step), lambda at: F.get(words, at))))

    return F.concat(F.array(leaf), F.flatten(F.transform(steps, subsets)))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Where lines are (``text_key``, ``line``: hashes) and which of them (``line``) recur.

    ``keep_in`` is the text that keeps a recurring long line, null for other lines. It is the one
    with the smallest hash, so that of two near copies the same one keeps all they share.
    Documents with equal texts count as one, or copies of a document would drop all its lines.
    Lines of fewer words than lead to a leaf recur only as they are, and blank lines never do.
    """
    lines = (docs.where("text is not null")
             .select(F.xxhash64("text").alias("text_key"),
                     F.explode(F.array_distinct(F.split("text", "\n"))).alias("words"))
             .where(F.col("words").rlike(r"[^\s\p{Z}]")).withColumn("words", _masked(F.col("words")))
             .withColumn("line", _line_hash(F.col("words"))).withColumn("words", _words(F.col("words")))
             .withColumn("long", F.size("words") >= LONG_WORDS)
             .withColumn("leaf", F.when(
                 F.size("words") >= LEADING_WORDS, F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS)))))
    places = saved(lines.select("text_key", "leaf", "line", "long").distinct())
    counts = saved(places.groupBy("leaf", "line", "long").agg(F.count(F.lit(1)).alias("documents"), F.min("text_key").alias("first_text")))
    enough = F.col("documents") >= F.when(F.col("long"), min(2, min_documents)).otherwise(min_documents)
    keep_in = F.when(F.col("long"), F.col("first_text")).alias("keep_in")
    leaves = stored(counts.where("leaf is not null").groupBy("leaf", "long").agg(F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("lines"))
                    .where(enough & (F.col("lines") > 1)).select("leaf"))

    # Each line once, with the number of documents it stands for.
    shared = saved(lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "line").agg(F.first("words").alias("words"))
                   .join(counts, ["leaf", "line"]))
    grouped = saved(shared.select("line", "long", "documents", F.explode(_groups(F.col("leaf"), F.col("words"))).alias("group")))
    # Groups of the same lines have the same template: one of them is enough.
    groups = stored(grouped.groupBy("group", "long").agg(F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("lines"),
                                                         F.bit_xor("line").alias("members"))
                    .where(enough & (F.col("lines") > 1))
                    .groupBy("lines", "members").agg(F.min_by(F.struct("group", "documents"), "group").alias("one"))
                    .select("one.group", F.col("one.documents").alias("total")))
    members = grouped.join(groups, "group").join(shared.select("line", "words"), "line")
    votes = (members.select("group", "total", "documents", F.posexplode("words").alias("place", "word"))
             .groupBy("group", "total", "place", "word").agg(F.sum("documents").alias("votes")))
    template = stored(votes.where("2 * votes > total").groupBy("group").agg(F.collect_list(F.struct("place", "word")).alias("template")))
    same = F.size(F.filter("template", lambda t: F.get(F.col("words"), t["place"]) == t["word"]))
    alike = stored(members.join(template, "group").where(same >= SIMILARITY * F.size("words")).select("group", "long", "line"))
    # A document counts once for a template, however many of its lines have it.
    recurring = (places.select("text_key", "line").join(alike, "line").groupBy("group", "long")
                 .agg(F.count_distinct("text_key").alias("documents"), F.min("text_key").alias("first_text"))
                 .where(enough).select("group", keep_in))
    by_template = alike.join(recurring, "group").select("line", "keep_in")
    as_it_is = counts.where(enough).select("line", keep_in)
    return places.select("text_key", "line"), by_template.union(as_it_is).distinct()


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and their number in ``dropped_lines``.

    Order and everything else about the remaining lines stay as they are. A null text stays null and
    a text that consists of recurring lines becomes empty; no document is dropped. An existing
    column ``dropped_lines`` is replaced, all others are kept.
    """
    places, recurring = recurring_lines(docs, min_documents)
    found = (places.join(recurring, "line").where("keep_in is null or keep_in <> text_key")
             .groupBy(F.col("text_key").alias("_text")).agg(F.collect_set("line").alias("_dropped")))
    marked = (docs.drop("dropped_lines").withColumn("_key", F.xxhash64("text"))
              .join(found, F.col("_key") == F.col("_text"), "left"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_dropped"), _line_hash(_masked(line))))
    result = F.when(F.col("_dropped").isNotNull(), let(kept, lambda k: F.struct(
        F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).alias("n"))))
    return (marked.withColumn("_result", result)
            .withColumn("text", F.coalesce("_result.text", "text"))
            .withColumn("dropped_lines", F.coalesce("_result.n", F.lit(0)))
            .drop("_result", "_dropped", "_key", "_text"))


def documents_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that it shares with at least four other texts, and
    without the long lines that another text keeps."""
    return drop_recurring_lines(documents(spark, base_dir).select("doc_id", "text"))
