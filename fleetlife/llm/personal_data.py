"""Personal data in texts, and the words around it that give it away.

Mail and IP addresses, card and phone numbers are found by pattern.  Each value
is a protected entity.  Masking it isn't enough where a nearby word, such as a
rare name, stands for it in the whole corpus.  The corpus tells how much a word
reveals: the pointwise mutual information of word and entity, as a share of the
entity's own information.  Near 1 the word occurs with that entity only.  Words
above one threshold are generalised, above a higher one removed.  Every pair of
word and entity has a score, also one seen once: each word counts as if it stood
elsewhere half a time more, which lowers the scores of rare words most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.storage import saved
from fleetlife.llm.texts import bound

_LOCAL = "[A-Za-z0-9._%+-]"
#: Loops are possessive and addresses begin where a run of their characters does: this finds the same and takes linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters on either side of a value whose words may reveal it.
CONTEXT = 60
#: A word of any length between white space, punctuation, quotes or brackets; parts of addresses are none.
WORD = r"""(?<![^\s\p{Ps}\p{Pi}"'])\p{L}++(?![^\s\p{Pe}\p{Pf}"'.,;:!?]|[.,;:!?][\p{L}\p{N}])"""
#: Occurrences elsewhere that are added to those counted.
UNSEEN = 0.5
GENERALISE, REMOVE = 0.8, 0.95

SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def spans(text: Column, pattern: str) -> Column:
    """All matches in order, in code points, each with its value and surroundings."""
    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, bound(F.split(text, pattern, -1), lambda gaps: _placed(found, gaps))).otherwise(F.array().cast(SPAN)))


def _placed(found: Column, gaps: Column) -> Column:
    """Where the matches are, from their lengths and those of the gaps around them."""
    step = lambda acc, x: F.struct(
        (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
        F.concat(acc["out"], F.array(F.struct(
            (acc["at"] + F.length(x["gap"])).alias("start"), (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"), x["value"].alias("value"),
            _whole_words(x["gap"], F.right, r"^\p{L}+").alias("before"), _whole_words(x["next"], F.left, r"\p{L}+$").alias("after")))).alias("out"))
    parts = F.transform(found, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("next")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))
    return F.aggregate(parts, start, step, lambda acc: acc["out"])


def _whole_words(gap: Column, side, cut: str) -> Column:
    """The CONTEXT characters on one side of a gap, without a word that reaches beyond them."""
    return F.when(F.length(gap) > CONTEXT, F.regexp_replace(side(gap, F.lit(CONTEXT + 1)), cut, "")).otherwise(gap)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check. Zeros in front don't change it."""
    padded, total = F.lpad(number, 19, "0"), F.lit(0)
    for k in range(19):
        d = F.substring(padded, 19 - k, 1).cast("int")
        total = total + (d if k % 2 == 0 else 2 * d - F.when(d > 4, 9).otherwise(0))
    return total % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(digits(v)).between(13, 19), luhn(digits(v))).otherwise(False),
    "phone": lambda v: F.length(digits(v)).between(9, 15),
}


def found_data(text: Column, kind: str) -> Column:
    """The valid matches of one kind."""
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
    return F.when(hint, F.filter(spans(text, PATTERNS[kind]), lambda s: VALID[kind](s["value"]))).otherwise(F.array().cast(SPAN))


def _entity(kind: str):
    """Names the entity behind a span: the same number is the same entity however it is spaced."""
    plain = {"email": F.lower, "ip": lambda v: v}.get(kind, digits)
    return lambda s: F.struct(F.concat(F.lit(f"{kind}:"), plain(s["value"])).alias("entity"),
                              *[s[c].alias(c) for c in ("start", "end", "before", "after")])


def revealing_words(found: DataFrame, words: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Words beside protected values that disclose them: ``_row``, ``start``, ``end``, ``kind`` (hint or leak).

    ``found`` has ``_row`` and an array for each kind of value, ``words`` the
    number ``n`` of occurrences of each ``word`` in the corpus.
    """
    values = F.concat(*[F.transform(kind, _entity(kind)) for kind in PATTERNS])
    mentions = found.select("_row", F.inline(values))
    sides = [mentions.select("_row", "entity", base.alias("base"), F.inline(spans(F.col(side), WORD)))
             for side, base in (("before", F.col("start") - F.length("before")), ("after", F.col("end")))]
    near = saved(sides[0].unionByName(sides[1]).select("_row", "entity", F.lower("value").alias("word"),
                                                       (F.col("base") + F.col("start")).alias("start"), (F.col("base") + F.col("end")).alias("end")), "words-near-data")
    pairs = saved(near.groupBy("entity", "word").agg(F.count("*").alias("together")), "words-with-data")
    entities = saved(near.groupBy("entity").agg(F.count("*").alias("around")), "protected-values")
    total = words.agg(F.sum("n")).first()[0] or 1
    own = -F.log2(F.col("around") / total)
    mutual = own + F.log2(F.col("together") / (F.col("n") + UNSEEN))
    known = saved(pairs.join(words, "word").join(entities, "entity").where(mutual >= generalise * own)
                  .select("entity", "word", (mutual >= remove * own).alias("leak")), "revealing-words")
    return near.join(known, ["entity", "word"]).groupBy("_row", "start", "end").agg(
        F.when(F.max("leak"), "leak").otherwise("hint").alias("kind"))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every word in all texts: ``word``, ``n``."""
    words = F.explode(F.split(F.lower(F.col(text)), r"[^\p{L}]+"))
    return docs.select(words.alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the arrays ``email``, ``ip``, ``card``, ``phone`` and ``words``, and ``sanitised``.

    Arrays hold ``start`` and ``end`` in code points; ``words`` also the kind,
    hint for a word to generalise and leak for one to remove.  ``sanitised`` is
    the text without all of them.  A null text has nothing and counts as empty;
    other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = saved(rows.select("_key", "_text", F.monotonically_increasing_id().alias("_row"), *[found_data(F.col("_text"), k).alias(k) for k in PATTERNS]), "personal-data")
    words = saved(word_counts(found, "_text"), "word-counts")
    telling = revealing_words(found, words).groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("words"))
    return (found.join(saved(telling, "revealing-spans"), "_row", "left")
            .withColumn("words", F.coalesce("words", F.array().cast("array<struct<start:int,end:int,kind:string>>")))
            .select(F.col("_key").alias(key), *PATTERNS, "words",
                    sanitised(F.col("_text"), *[F.transform(k, _marked(k)) for k in PATTERNS], F.col("words")).alias("sanitised")))


def _marked(kind: str):
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"))


def sanitised(text: Column, *found: Column) -> Column:
    """The text with each span replaced: values by their kind, hints by what kind of word they are, leaks by nothing.

    ``found`` are arrays of structs ``start``, ``end`` and ``kind``; of overlapping spans the first covers its part.
    """
    ordered = F.array_sort(F.concat(*found))
    word = lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])
    label = lambda s: (F.when(s["kind"] == "leak", "").when(s["kind"] == "hint", F.when(word(s).rlike(r"^\p{Lu}"), "[name]").otherwise("[word]"))
                       .otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    step = lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
        s["end"].alias("at"), F.concat(acc["out"], F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), label(s))).alias("out")))
    return F.aggregate(ordered, start, step, lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
