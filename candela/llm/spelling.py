"""Groups of spelling variants: frequent words that differ by one letter, and the form most people write.

Two words one letter apart have letter multisets that differ in at most two places. Partition and
enumerate: the letters are dealt into four groups, and a difference in two places leaves two of the
groups alike. So each word gets a signature for every two groups, and near words share one of them.
As the words also agree before or after the letter that differs, a signature takes in the matching
half of the word; this keeps the groups of equal signatures small. Equal signatures are joined, and
every pair found is verified.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.texts import kept

#: A run of Latin letters.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters by group, each group about as frequent as the others. All other letters make up the fourth.
GROUPS = ["ehdgj", "tnlpz", "aicyq"]


def words(docs: DataFrame) -> DataFrame:
    """doc_id and word of every run of Latin letters in the whole texts, A-Z in lower case. Null has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def signatures(frequent: DataFrame) -> DataFrame:
    """signature, longer, word and n: several rows for each word.

    A word is compared with words of its length or one more, and, as the `longer` one, with shorter ones.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    parts = [F.regexp_replace(letters, f"[^{group}]", "") for group in GROUPS]
    rows = frequent.select("word", "n", *[p.alias(f"part{i}") for i, p in enumerate(parts)],
                           F.regexp_replace(letters, f"[{''.join(GROUPS)}]", "").alias("part3"))
    word = F.col("word")

    def half(length: Column, first: bool) -> Column:
        size = F.floor(length / 2).cast("int")
        return F.substring(word, F.lit(1), size) if first else F.right(word, length - size)

    found = [F.struct(F.xxhash64(F.lit(first), F.lit(i), length, half(length, first), f"part{a}", f"part{b}").alias("signature"),
                      F.lit(longer).alias("longer"))
             for longer in (False, True) for length in [F.length(word) - int(longer)]
             for first in (True, False) for i, (a, b) in enumerate(combinations(range(4), 2))]
    return rows.select(F.explode(F.array(*found)).alias("s"), "word", "n").select("s.*", "word", "n")


def near_words(frequent: DataFrame) -> DataFrame:
    """word, near and near_n: every two of the words that one inserted, deleted or replaced letter sets apart."""
    rows = signatures(frequent)
    short = rows.where("NOT longer").select("signature", "word", "n")
    other = rows.select("signature", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (short.join(other, "signature").where("longer OR near > word")
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct())
    both = F.explode(F.array(F.struct("word", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the forms (word, form) lead to in the end.

    Every step leads to a more frequent word, so the steps end. Each round doubles the steps taken.
    """
    roots = kept(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = kept(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every frequent word.

    Takes a row with a word for each time that one is written; null and other columns don't matter. Words
    of `shortest` letters or more that occur `least` times or more count. n_near is how many of them are one
    letter away. form is the most frequent of these, the first in code-point order among equals, if it
    occurs at least `times` as often as the word, and null otherwise; form_n is how often. root is where
    the forms lead to, or the word itself. No words give an empty table.
    """
    frequent = kept(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= least), "frequent-words")
    near = near_words(frequent).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = kept(frequent.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
