"""Finding known licence texts by their canonical digest.

Two copies of a licence differ in letter case, punctuation, line breaks,
spelling and the copyright notice.  With those differences removed they are
equal, so a digest join finds them.  A text is looked up whole, as a licence
file, and line by line, as it names its licence in a notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.llm.licence_texts import EQUIVALENT_WORDS, GRANT_OPENINGS, LICENCE_TEXTS, copyright_phrases

_OPENING = r"\b(?:" + "|".join(phrase.replace(" ", r"\W+") for phrase in GRANT_OPENINGS) + r")\b"
# "Copyright" with a sign, a year or a name after it, not with a word that follows it in the licences themselves.
_NOTICE = r"\bcopyright\W+(?:\(c\)|©|\d|(?!(?:" + "|".join(copyright_phrases()) + r")s?\b)\p{L})"
_TO_OPENING = rf"(?:(?!{_OPENING})[^\n])*+"
# A notice is a line of its own, or goes up to the grant on the same line.
_COPYRIGHT = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n©(]*+(?:{_NOTICE}|\(c\)\W+\d|©|all rights reserved){_TO_OPENING}"
    rf"|{_NOTICE}{_TO_OPENING}(?={_OPENING})"
)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower-case words, one space between them, in one spelling, without copyright notices."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    # With a space on either side of every line, words are replaced whole.
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for word, usual in EQUIVALENT_WORDS.items():
        text = F.replace(text, F.lit(f" {word} "), F.lit(f" {usual} "))
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def whole_text(lines: Column) -> Column:
    """All lines as one, so that line breaks make no difference."""
    text = F.array_join(F.filter(lines, lambda line: line != ""), " ")
    # Spellings of two words can stand on two lines.
    for words, usual in EQUIVALENT_WORDS.items():
        if " " in words:
            text = F.replace(text, F.lit(f" {words} "), F.lit(f" {usual} "))
    return text


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest`` and ``licence`` of every known text."""
    texts = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, texts in LICENCE_TEXTS.items() for text in texts]
    known = spark.range(1).select(F.inline(F.array(*texts)))
    digests = known.select(F.sha2(whole_text(canonical_lines(F.col("text"))), 256).alias("digest"), "licence").distinct().collect()
    # Only the digests go into later plans, not the texts.
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(r.digest).alias("digest"), F.lit(r.licence).alias("licence")) for r in digests])))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Look up every document (``doc_id``, ``text``) among the known licence texts.

    Returns one row per doc_id: ``licence``, if the whole text is one, and
    ``notices``, the sorted licences that single lines name.  Null, empty
    and unknown texts have neither.  Other columns are ignored; an empty
    table gives an empty result.
    """
    canonical = docs.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    rows = canonical.select("doc_id", F.posexplode(F.concat(F.array(whole_text(F.col("lines"))), "lines")).alias("place", "unit"))
    rows = rows.select("doc_id", (F.col("place") == 0).alias("whole"), F.sha2("unit", 256).alias("digest"))
    # The known texts are a fixed list in the library.
    found = rows.join(F.broadcast(known_digests(docs.sparkSession)), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )
