"""Word lists used by the text jobs, loaded from the ``lexicon_terms`` table.

Every list is a parameter of the text operators; ``Lexicons`` just bundles the
standard ones. The table is a small reference table, fetched once with a size
check so an oversized table fails loudly instead of flooding the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wellscope.sources.tables import LEXICON, read_table

MAX_LEXICON_ROWS = 1_000_000

# Importance categories, in the order a word is assigned to them.
CATEGORY_LEXICONS = [("death", "cat_death"), ("negation", "cat_negation"),
                     ("first_person", "cat_first_person"), ("emotion", "cat_emotion")]


@dataclass
class Lexicons:
    terms: dict[str, list[str]] = field(default_factory=dict)
    synonyms: dict[str, str] = field(default_factory=dict)

    def get(self, name: str) -> list[str]:
        return list(self.terms.get(name, []))

    @property
    def stop_en(self) -> list[str]:
        return self.get("stop_en")

    @property
    def stop_zh(self) -> list[str]:
        return self.get("stop_zh")

    @property
    def risk(self) -> list[str]:
        return self.get("risk")

    @property
    def positive(self) -> list[str]:
        return self.get("positive")

    @property
    def negative(self) -> list[str]:
        return self.get("negative")

    @property
    def first_person(self) -> list[str]:
        return self.get("first_person")

    @property
    def negation(self) -> list[str]:
        return self.get("negation")

    @property
    def segment_zh(self) -> list[str]:
        return self.get("segment_zh")


def load_lexicons(spark: SparkSession, root: str) -> Lexicons:
    """Read ``lexicon_terms`` from ``root`` into a ``Lexicons`` bundle (ordered by term id)."""
    df = read_table(spark, root, LEXICON).select("term_id", "lexicon", "term", "maps_to")
    rows = df.orderBy("term_id").limit(MAX_LEXICON_ROWS + 1).collect()
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError("lexicon table too large to use as literal word lists")
    lex = Lexicons()
    for r in rows:
        lex.terms.setdefault(r.lexicon, []).append(r.term)
        if r.lexicon == "synonym" and r.maps_to is not None:
            lex.synonyms[r.term] = r.maps_to
    return lex


def literal_array(words: list[str]):
    """An ``array<string>`` literal of the given words (empty arrays stay typed)."""
    if not words:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(w) for w in words])


def literal_map(mapping: dict[str, str]):
    if not mapping:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
