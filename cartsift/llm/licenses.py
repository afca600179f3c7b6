"""Recognising licences sentence by sentence, with SQL functions only and without a shuffle.

As in German et al., "A sentence-matching method for automatic license identification" (2010), a text is split
into sentences, each is normalised and mapped to the identifiers of known licence sentences, and ordered rules
are matched against the sequence of identifiers. The sentences and rules are in :mod:`cartsift.llm.license_rules`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import (
    any_of,
    evaluate_once,
    nested_literal,
    named_struct,
)
from cartsift.functions.frames import with_expensive_columns
from cartsift.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    NEGATED_GRANT_PATTERN,
    LEGAL_TERMS_PATTERN,
    NORMALISATIONS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A single line break does not end a sentence, because licence texts are wrapped. Nor does the dot of "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\bv\.|\binc\.|\bltd\.)\s|\n[^\p{L}\p{N}\n]*+\n"
# Shorter sentences, such as list numbers and headings, do not interrupt a licence.
_MIN_PROSE_LENGTH = 20
# By custom a licence follows "Copyright ... All rights reserved.", and then those words reserve nothing more.
_OPTIONAL_COPYRIGHT_HEADER = "(?: copyright rights_reserved)?"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """The licences that the ``text`` of each row states.

    Returns ``doc_id``, ``licenses`` (sorted), ``license`` (the most restrictive; of equals the last by name), its
    ``category``, and the ``sentences`` that were recognised, in order. Without a licence the category is
    ``unknown`` if some sentence is about rights, and otherwise ``none``.

    A null or empty text states nothing, and a long one is read to its end. Each row is scanned by itself, also
    with a null or repeated ``doc_id``. Other columns are ignored, and an empty table gives no rows.
    """
    identified = with_expensive_columns(
        docs.select("doc_id", "text"), sentences=sentence_ids(F.col("text"))
    )
    matched = with_expensive_columns(
        identified, found=_apply_rules(F.col("sentences"), rules)
    )
    strictest = F.array_max("found")
    sentences = F.array_remove("sentences", "prose")
    without_licence = F.when(F.size(sentences) > 0, "unknown").otherwise("none")
    return matched.select(
        "doc_id",
        strictest["license"].alias("license"),
        F.coalesce(
            F.get(F.lit(list(CATEGORIES)), strictest["strictness"]), without_licence
        ).alias("category"),
        F.sort_array(F.array_distinct("found.license")).alias("licenses"),
        sentences.alias("sentences"),
    )


def sentence_ids(text: Column) -> Column:
    """The identifiers of a text's sentences, such as ``gpl-3.0``. Empty for the many texts without any cue.

    A sentence about rights that is not known is ``unknown``, one that denies a licence is ``denial``, and any
    other is ``prose``. Where punctuation is missing, one sentence can have several identifiers.
    """

    def of_sentence(sentence: Column) -> Column:
        known = F.when(
            _has_license_keyword(sentence),
            evaluate_once(_normalise_sentence(sentence), _match_sentence_ids),
        )
        return F.coalesce(
            known,
            F.array_repeat(
                F.lit("prose"), (F.length(sentence) >= _MIN_PROSE_LENGTH).cast("int")
            ),
        )

    def of_text(lowered: Column) -> Column:
        identifiers = F.flatten(
            F.transform(F.split(lowered, _SENTENCE_END), of_sentence)
        )
        return F.when(_has_license_keyword(lowered), identifiers).otherwise(F.array())

    return evaluate_once(F.lower(text), of_text)


def _has_license_keyword(lowered: Column) -> Column:
    return any_of(lowered.contains(cue) for cue in LICENSE_KEYWORDS)


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATIONS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column) -> Column:
    """The identifiers in a normalised sentence, from left to right; null if it is not about rights."""

    def find(name: str, pattern: str) -> Column:
        words = F.lit(rf"\b{pattern}\b")
        versions = (
            F.regexp_extract_all(sentence, words, 1)
            if re.compile(pattern).groups
            else F.array(F.lit(""))
        )
        names = F.transform(
            versions, lambda version: F.concat(F.lit(name), _version_suffix(version))
        )
        return F.when(
            F.rlike(sentence, words),
            named_struct(place=F.regexp_instr(sentence, words), names=names),
        )

    def decide(known: Column) -> Column:
        unknown = F.when(sentence.rlike(LEGAL_TERMS_PATTERN), F.array(F.lit("unknown")))
        return F.when(F.size(known) > 0, F.flatten(known["names"])).otherwise(unknown)

    found = F.filter(
        F.array(*(find(*entry) for entry in SENTENCE_PATTERNS.items())),
        lambda match: match.isNotNull(),
    )
    return F.when(
        sentence.rlike(NEGATED_GRANT_PATTERN), F.array(F.lit("denial"))
    ).otherwise(evaluate_once(F.sort_array(found), decide))


def _version_suffix(version: Column) -> Column:
    return F.when(version == "", "").otherwise(
        F.concat(F.lit("-"), F.rpad(version, 3, ".0"))
    )


def _apply_rules(sentences: Column, rules: Sequence[LicenseRule]) -> Column:
    """The ``strictness`` and ``license`` of every match, with each sentence used by the first rule that fits."""

    def entry(rule: LicenseRule) -> dict:
        first, _, rest = rule.sentences.partition(" ")
        pattern = (
            rf"{_OPTIONAL_COPYRIGHT_HEADER} {first}(-\S+|) {rest}".rstrip() + "(?= )"
        )
        return {
            "pattern": pattern,
            "license": rule.license,
            "strictness": CATEGORIES.index(rule.category),
        }

    def apply(state: Column, rule: Column) -> Column:
        def match(version: Column) -> Column:
            return named_struct(
                strictness=rule["strictness"],
                license=F.replace(rule["license"], F.lit("{}"), version),
            )

        matches = F.transform(
            F.regexp_extract_all(state["unused"], rule["pattern"], 1), match
        )
        unused = F.regexp_replace(state["unused"], rule["pattern"], F.lit(" used"))
        return named_struct(unused=unused, found=F.array_union(state["found"], matches))

    table = nested_literal(
        list(map(entry, rules)),
        "array<struct<pattern: string, license: string, strictness: int>>",
    )
    nothing = F.array().cast("array<struct<strictness: int, license: string>>")
    start = named_struct(
        unused=F.concat(F.lit(" "), F.array_join(sentences, " "), F.lit(" ")),
        found=nothing,
    )
    about_rights = F.size(F.array_remove(sentences, "prose")) > 0
    return F.when(about_rights, F.aggregate(table, start, apply)["found"]).otherwise(
        nothing
    )
