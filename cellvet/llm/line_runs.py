"""Delete lines that repeat earlier ones, by runs of lines.

A later copy goes when it belongs to a repeated run of lines that is long enough in all, be it one
line or many. Repeated runs need not be followed to their full length for that: each one is the union
of the shortest runs within it that are long enough themselves. These start or end at a given line, so
there are two for a line at most, and all lie in one row. They are named by hashes of their lines;
among equal names the first run keeps its lines, the others lose theirs.

Built-in functions only. What is shuffled are names and places, then texts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
WHITE = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shortest_runs(lines: str, min_chars: int, least: int) -> Column:
    """For each of ``lines``: the shortest run from there on with ``min_chars`` characters and ``least``
    lines, as ``n, size, name, start, stop``. Lines from which no such run starts are left out."""

    def longer(run: Column, x: Column) -> Column:
        more = F.struct(
            (run["n"] + x["n"]).alias("n"), (run["size"] + 1).alias("size"),
            F.xxhash64(run["name"], x["line"]).alias("name"), run["start"].alias("start"), x["i"].alias("stop"),
        )
        return F.when((run["n"] >= min_chars) & (run["size"] >= least), run).otherwise(more)

    def run_from(x: Column, k: Column) -> Column:
        none = F.struct(
            F.lit(0).alias("n"), F.lit(0).alias("size"), F.lit(least).cast("long").alias("name"),
            x["i"].alias("start"), x["i"].alias("stop"),
        )
        reach = F.when(x["n"] >= min_chars, least).otherwise(max(min_chars, least))  # no line is empty
        return F.aggregate(F.slice(lines, k + 1, reach), none, longer)

    return F.filter(F.transform(lines, run_from), lambda run: (run["n"] >= min_chars) & (run["size"] >= least))


def repeatable_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """The shortest runs of ``min_chars`` characters: ``name, doc, at, upto``. ``doc`` orders the documents.

    Those that start at a line may be that line alone. Those that end at one have two lines or more:
    they add what stands before a short line, and the blank lines between two long ones.
    """
    numbered = F.transform(
        text_lines(F.col("text")),
        lambda line, i: F.struct(i.alias("i"), F.xxhash64(line).alias("line"), F.char_length(F.btrim(line, F.lit(WHITE))).alias("n")),
    )
    rows = docs.select("doc", F.filter(numbered, lambda x: x["n"] > 0).alias("lines"))
    rows = rows.select("doc", "lines", F.reverse("lines").alias("back"))
    place = lambda run, at, upto: F.struct(run["name"].alias("name"), run[at].alias("at"), run[upto].alias("upto"))
    ahead = F.transform(shortest_runs("lines", min_chars, 1), lambda run: place(run, "start", "stop"))
    back = F.transform(shortest_runs("back", min_chars, 2), lambda run: place(run, "stop", "start"))
    return rows.select("doc", F.inline(F.concat(ahead, back)))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with later copies of repeated lines cut from ``text``, and ``n_lines_cut``.

    A run of one or more lines goes where the same run starts earlier, if its lines have ``min_chars``
    characters or more together, white space at their ends left out. Earlier means: in a document
    with a smaller id (null first), or further up in the same one. So what stays of later copies are
    trivial lines such as a lone bracket, unless lines next to them repeat as well. Blank lines are
    passed over when runs are compared, and go with a run that holds them. Every row comes back,
    those that lose all lines with an empty text; null texts stay null. Rows that repeat both id and
    text are one document and keep the same lines. A column ``n_lines_cut`` of the input is replaced.
    """
    body = F.col(f"`{text}`")
    doc = F.struct(F.col(f"`{row_id}`").alias("id"), F.xxhash64(f"`{row_id}`", body).alias("key"))
    runs = repeatable_runs(docs.select(doc.alias("doc"), body.alias("text")), min_chars)
    firsts = runs.groupBy("name").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
    later = runs.join(firsts.where("n > 1"), "name").where(F.struct("doc", "at") > F.col("first"))
    cut = later.groupBy(F.col("doc.key").alias("_key"), F.col("doc.id").alias("_id")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", "upto")))).alias("_cut")
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_lines_cut"]
    keyed = docs.select(F.struct(*kept).alias("_row"), doc.alias("_doc"))
    joined = keyed.join(cut, (F.col("_doc.key") == F.col("_key")) & F.col("_doc.id").eqNullSafe(F.col("_id")), "left")
    lines = text_lines(F.col("_row").getField(text))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_cut"))
    shorter = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    new = F.when(F.col("_cut").isNull(), F.col("_row").getField(text)).otherwise(shorter)
    columns = [new.alias(c) if c == text else F.col("_row").getField(c).alias(c) for c in docs.columns if c.lower() != "n_lines_cut"]
    return joined.select(*columns, F.coalesce(F.size("_cut"), F.lit(0)).alias("n_lines_cut"))
