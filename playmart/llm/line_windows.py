"""Removes passages that occurred before, wherever they are in the corpus.

Texts are cut into lines, and long lines also at the ends of sentences. Every three
consecutive pieces form a window, and so do one or two that together are as long as a long
line. Windows overlap, so a longer passage is covered without knowing where it begins.
Windows with the same pieces are found across all documents. The first occurrence in order
of document id keeps its pieces. For each later one the positions it covers are merged and
taken out of the text, so every piece that goes still stands somewhere earlier.

Single short lines that many documents share, such as a licence notice between different
neighbours, stay, and so does a sentence of which only a part stood earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.rows import numbered
from playmart.session import work_dir

WINDOW_PIECES = 3
# Characters, about 50 words.
LONG_LINE = 250
# Short sentences stay with the next one. Where a line is cut depends only on the characters
# just before, so a passage is cut alike in every line that holds it.
SENTENCE_END = r"(?<=[.!?…。！？])(?:(?=\s)(?<=[^.!?…]{40}[.!?…])|(?=.)(?<=[^。！？]{15}[。！？]))"


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           long_line: int = LONG_LINE) -> DataFrame:
    """One row per document: ``row`` (its other columns), the new ``text``, ``n_lines`` and ``removed``.

    ``removed`` lists the positions of lines taken out whole, counted from 0 over all lines of
    the text; a long line can also lose some sentences and keep the others. ``long_line`` is the
    number of characters from which one or two lines are a passage of their own. Blank lines belong
    to no window and stay. NULL texts stay NULL, and a document that repeats earlier ones
    throughout ends up with an empty text. Documents without an id come last, rows that share
    an id count in the order in which they are stored.
    """
    lines = F.split(F.col(text_col).cast("string"), "\n")
    cut = F.transform(lines, lambda line: F.when(F.length(line) >= long_line, F.split(line, SENTENCE_END)).otherwise(F.array(line)))
    rows = numbered(docs.withColumn("__cut", cut), [c for c in docs.columns if c != text_col], "passages", doc=F.col(id_col).cast("long"),
                    pieces=F.flatten("__cut"), line_of=F.flatten(F.transform("__cut", lambda held, line: F.array_repeat(line, F.size(held)))))

    filled = F.expr("filter(sequence(0, size(pieces) - 1), i -> pieces[i] rlike '\\\\S')")
    # Indentation counts, but white space around a part of a line depends on where the line was cut.
    piece = "if(get(line_of, i - 1) <=> line_of[i] OR get(line_of, i + 1) <=> line_of[i], trim(pieces[i]), pieces[i])"
    # Two hashes of 64 bits: with one, a large corpus would meet windows that agree by chance.
    places = rows.withColumn("at", filled).select("row_id", "doc", "at", F.expr(
        f"transform(transform(at, i -> {piece}), p -> struct(xxhash64(p) AS a, xxhash64('second', p) AS b, length(p) AS size))").alias("held"))
    windows = []
    for n in range(1, WINDOW_PIECES + 1):
        held = [f"held[k + {i}]" for i in range(n)]
        starts = f"sequence(0, size(at) - {n})"
        if n < WINDOW_PIECES:
            starts = f"filter({starts}, k -> {' + '.join(f'{h}.size' for h in held)} >= {long_line})"
        window = (f"struct(xxhash64({', '.join(f'{h}.a' for h in held)}) AS h1, xxhash64({', '.join(f'{h}.b' for h in held)}) AS h2, "
                  f"at[k] AS start, at[k + {n - 1}] AS stop)")
        windows.append(F.when(F.size("at") >= n, F.expr(f"transform({starts}, k -> {window})")))
    windows = places.select("row_id", "doc", F.explode(F.flatten(F.array_compact(F.array(*windows)))).alias("w")).select(
        "w.h1", "w.h2", "w.stop", F.struct(F.col("doc").isNull().alias("last"), "doc", "row_id", "w.start").alias("place"))
    # Most windows occur once. They are told by one hash alone, before any window travels with its place.
    repeated = windows.groupBy("h1").agg(F.count("*").alias("found")).where("found > 1").select("h1")
    found = work_dir(docs.sparkSession, "repeated_passages")
    windows.join(repeated, "h1").write.parquet(found)
    windows = docs.sparkSession.read.parquet(found)
    first = windows.groupBy("h1", "h2").agg(F.min("place").alias("first"))
    later = windows.join(first, ["h1", "h2"]).where("place != first")
    covered = later.groupBy(F.col("place.row_id").alias("row_id")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("place.start", "stop")))).alias("covered"))

    # Blank pieces between the others of a window stay.
    kept = F.expr("sort_array(array_union(array_except(sequence(0, size(pieces) - 1), covered), filter(covered, i -> NOT pieces[i] rlike '\\\\S')))")
    judged = rows.join(covered, "row_id", "left").withColumn("kept", F.when(F.col("covered").isNull(), F.sequence(F.lit(0), F.size("pieces") - 1)).otherwise(kept)).withColumn(
        "before", F.concat(F.array(F.lit(-1)), "kept"))
    # Each piece that stays, with the one that stays before it. The last pair has no piece and adds nothing.
    text = F.expr("""array_join(transform(arrays_zip(kept, before), p -> CASE
        WHEN p.kept IS NULL THEN NULL
        WHEN p.before >= 0 AND line_of[p.kept] = line_of[p.before] THEN pieces[p.kept]
        ELSE concat(if(p.before < 0, '', '\n'), if(p.kept > 0 AND line_of[p.kept] = line_of[p.kept - 1], ltrim(pieces[p.kept]), pieces[p.kept])) END), '')""")
    whole = F.sort_array(F.array_except(F.transform("covered", lambda i: F.col("line_of")[i]), F.transform("kept", lambda i: F.col("line_of")[i])))
    return judged.select("row", F.when(F.col("pieces").isNotNull(), text).alias("text"),
                         F.when(F.col("pieces").isNull(), 0).otherwise(F.element_at("line_of", -1) + 1).alias("n_lines"),
                         F.coalesce(whole, F.array().cast("array<int>")).alias("removed"))
