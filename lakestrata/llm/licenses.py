"""Licence scan by rare words and relative positions.

A licence is known by a template: a sentence as it usually appears, with a key
phrase that must stand in it word for word.  Of each template the word that the
fewest documents contain (the highest inverse document frequency) is its rare
word.  Only documents with a rare word are looked at more closely: each place of
the word proposes where the template would begin, the words around it are
compared with the template's by relative position, and the key phrase is
verified.  The share of the template's words found in place is the score.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import lowered

#: What stands between words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence's label, its usual sentence and the phrase in it that is mandatory."""

    label: str
    sentence: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.sentence.split()

    @property
    def key_at(self) -> int:
        key, own = self.key.split(), self.words
        return next(i for i in range(len(own)) if own[i : i + len(key)] == key)


#: Phrases that name a licence wherever they stand.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]

TEMPLATES = [
    Template("mit", "released under the mit license", "mit license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    Template("lgpl", "under the gnu lesser general public license version 3", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
]


def word_list(text: Column) -> Column:
    """The text's words as an array."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of a small vocabulary over all rows of ``_words``."""
    known = F.array(*map(F.lit, vocabulary))
    # the empty word stands for the document itself
    seen = words.select(F.explode(F.array_append(F.array_intersect("_words", known), "")).alias("word"))
    counts = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}
    return {w: log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def _places(words: Column, template: Template, rare: str) -> Column:
    """Where the template would begin (from 0, perhaps before the text), by each place of its rare word."""
    offset = template.words.index(rare)
    return F.transform(
        F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.get(words, i - 1) == rare),
        lambda i: i - 1 - F.lit(offset),
    )


def _stands(words: Column, phrase: list[str], start: Column) -> Column:
    """Whether the phrase's words stand consecutively from ``start``."""
    return F.slice(words, F.greatest(start, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))


def _share(words: Column, template: Template, start: Column) -> Column:
    """Share of the template's words that stand at their relative position."""
    hits = sum((F.get(words, start + i).eqNullSafe(F.lit(w)).cast("int") for i, w in enumerate(template.words)), F.lit(0))
    return hits / len(template.words)


def _whole(words: Column, template: Template, rare: str) -> Column:
    """Where the template stands word for word."""
    return F.filter(_places(words, template, rare), lambda s: (s >= 0) & _stands(words, template.words, s))


def _best(words: Column, template: Template, rare: str) -> Column:
    """Best share of the template's words in place, over all places where its key phrase stands; else null."""
    verified = F.filter(
        _places(words, template, rare), lambda s: _stands(words, template.key.split(), s + template.key_at)
    )
    return F.array_max(F.transform(verified, lambda s: _share(words, template, s)))


def scan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: list[Template] = PHRASES,
    templates: list[Template] = TEMPLATES,
) -> DataFrame:
    """One row per document with the licences that its text names.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are the smallest and
    largest word number at which one starts (null without any), ``base_labels`` their labels.
    ``labels`` adds those of ``templates`` whose key phrase stands; ``score`` is the best share of a
    template's words in place, 1 for a full sentence or phrase and 0 without a licence.  Null and
    empty texts have no words and no licence.
    """
    known = [*phrases, *templates]
    # lower() is fast but changes letters outside ASCII too: it finds the documents to look at exactly
    rough = docs.select(F.col(doc_id), F.col(text).alias("_text"), word_list(F.lower(F.coalesce(F.col(text), F.lit("")))).alias("_words"))
    idf = rarity(rough, sorted({w for t in known for w in t.key.split()}))
    rare = {t: max(t.key.split(), key=lambda w: (idf[w], len(w), w)) for t in known}
    near = F.arrays_overlap("_words", F.array(*map(F.lit, sorted(set(rare.values())))))
    exact = F.when(near, word_list(lowered(F.col("_text")))).otherwise(F.array().cast("array<string>"))
    read = rough.select(doc_id, F.size("_words").cast("long").alias("n_words"), exact.alias("_words"))

    words = F.col("_words")
    searched = F.size(words) > 0
    none = F.array().cast("array<int>")
    starts = [
        F.when(searched, _whole(words, t, rare[t])).otherwise(none).alias(f"_base{i}") for i, t in enumerate(phrases)
    ]
    shares = [F.when(searched, _best(words, t, rare[t])).alias(f"_share{i}") for i, t in enumerate(templates)]
    found = read.select(doc_id, "n_words", *starts, *shares)
    every = F.concat(*[F.col(f"_base{i}") for i in range(len(phrases))])
    base = [F.when(F.size(f"_base{i}") > 0, F.lit(t.label)) for i, t in enumerate(phrases)]
    more = [F.when(F.col(f"_share{i}").isNotNull(), F.lit(t.label)) for i, t in enumerate(templates)]
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    best = F.array_max(F.array(*[F.col(f"_share{i}") for i in range(len(templates))]))
    return found.select(
        doc_id,
        "n_words",
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        listed(base).alias("base_labels"),
        listed([*base, *more]).alias("labels"),
        F.when(F.size(every) > 0, F.lit(1.0)).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )
