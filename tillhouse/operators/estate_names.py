"""Extract housing estate names from free-text addresses.

A name is a phrase that several households use and that is concentrated in one neighbourhood, unlike
a generic phrase such as "green gate". Phrases that also occur in covered addresses are treated as
street names, unless they match a known region. Spellings that differ in case, accents, punctuation
or one letter are treated as the same name.

Input *addresses* have the columns ``address_text``, its normalized form ``plain``, the normalized
``district``, ``household``, ``orders`` and ``covered`` (whether a rule matches the address).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    bool_or,
    coalesce,
    collect_list,
    concat,
    count_distinct,
    count_if,
    endswith,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    left,
    levenshtein,
    lit,
    max_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.grouping import argmax_label, union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.files import reliable_checkpoint

MIN_HOUSEHOLDS = 2

# Patterns for a word with its non-letter prefix, the prefix alone, and the separators allowed within a name.
_TOKEN = r"\PL*\pL[\pL\pM]*"
_BEFORE_WORD = r"\A\PL+"
_JOINED = r"\A[\s.'’-]+\pL"
_MIN_HOME_SHARE_PCT = 80
# Minimum households using a whole name, as a percentage of those using its rarest word.
_MIN_COHESION_PCT = 60
# Below this length one edit often yields another real word, so shorter words need more support to be corrected.
_MIN_DISTINCTIVE_LETTERS = 5
# Correcting a word to one from another neighbourhood requires this many times as many households.
_NONLOCAL_SUPPORT = 4
# A word with this many distinct predecessors, across neighbourhoods, starts a new segment such as a note.
_MIN_OPENER_CONTEXTS = 3
# Exception: it stays in the name if this many households use the preceding word, always followed by this one.
_MIN_COLLOCATION_HOUSEHOLDS = 5
# N-gram size used to prune longer candidate phrases. Affects performance only, not the result.
_PASSAGE_WORDS = 6


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _strip_word_prefix(tokens: Column) -> Column:
    return regexp_replace(tokens, _BEFORE_WORD, "")


def name_key(normalized_name: Column) -> Column:
    """Reduce a normalized name to space-separated words, the format of the ``estate`` column."""
    return array_join(transform(_tokenize(normalized_name), _strip_word_prefix), " ")


def _words(addresses: DataFrame) -> DataFrame:
    """Explode addresses into one row per word, dropping a trailing district as it is not part of an estate name."""
    district_suffix = concat(lit(" "), "district")
    stripped = when(
        endswith("plain", district_suffix),
        left("plain", F.length("plain") - F.length(district_suffix)),
    )
    token_arrays = {
        "tokens": _tokenize("address_text"),
        "words": transform(_tokenize(coalesce(stripped, "plain")), _strip_word_prefix),
    }

    def build_word_struct(word: Column, position: Column) -> Column:
        token = get("tokens", position)
        previous = when(
            (position > 0) & token.rlike(_JOINED), get("words", position - 1)
        ).otherwise("")
        following = coalesce(get("words", position + 1), lit(""))
        return make_struct(
            position=position,
            token=token,
            word=word,
            previous=previous,
            following=following,
        )

    address_columns = ["address_text", "district", "household", "covered"]
    return addresses.withColumns(token_arrays).select(
        *address_columns, inline(transform("words", build_word_struct))
    )


def _compute_coverage_stats(df: DataFrame, key: str) -> DataFrame:
    """Compute the ``households`` count, top district (``home``) and ``is_local`` and ``covered`` flags per key."""
    district_households = when(isnotnull("district"), col("households"))
    is_local = (
        zeroifnull(F.max(district_households)) * 100
        >= sum_or_zero(district_households) * _MIN_HOME_SHARE_PCT
    )
    covered = bool_or("covered").alias("covered")
    return (
        df.groupBy(key, "district")
        .agg(count_distinct("household").alias("households"), covered)
        .groupBy(key)
        .agg(
            *named(
                households=F.sum("households"),
                home=argmax_label("district", "households"),
                is_local=is_local,
            ),
            covered,
        )
    )


def _find_spelling_corrections(vocabulary: DataFrame) -> DataFrame:
    """Map each local ``word`` to a much more frequent ``spelling`` at edit distance 1, if there is one.

    The two must share their district, or always follow the same word. Candidates are blocked by
    deleting at most one letter, and each word is compared only with the most frequent word per block.
    """
    word, length = col("word"), F.length("word")
    deletion_variants = transform(
        sequence(lit(1), length + 1), lambda pos: overlay(word, lit(""), pos, 1)
    )
    rank = make_struct(rarity=-col("households"), word=word)
    blocking_keys = explode_structs(
        make_struct(circle=key, lead=lit(support_ratio))
        for key, support_ratio in (("home", 1), ("after", _NONLOCAL_SUPPORT))
    )
    blocks = (
        vocabulary.filter("is_local")
        .select("word", "households", rank.alias("rank"), blocking_keys)
        .filter(isnotnull("circle") | (col("lead") == 1))
        .withColumn("block", explode(array_distinct(deletion_variants)))
    )
    min_support = (
        col("households")
        * col("lead")
        * greatest(F.pow(_MIN_DISTINCTIVE_LETTERS / length, 3), lit(1.0))
    )
    return (
        blocks.withColumn(
            "best", F.min("rank").over(Window.partitionBy("lead", "circle", "block"))
        )
        .filter(
            (levenshtein("word", "best.word") == 1)
            & (-col("best.rarity") >= min_support)
        )
        .groupBy("word")
        .agg(F.min("best")["word"].alias("spelling"))
    )


def _build_vocabulary(words: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``spelling``, ``word_households`` and boundary flags ``may_end`` and ``opens``."""
    context_aggs = named(
        contexts=count_distinct("previous"),
        after=when(F.min("previous") == F.max("previous"), F.min("previous")),
        one_follower=F.min("following") == F.max("following"),
    )
    contexts = words.groupBy("word").agg(*context_aggs)
    vocabulary = reliable_checkpoint(
        _compute_coverage_stats(words, "word").join(contexts, "word")
    )
    features = named(
        spelling=coalesce("spelling", "word"),
        word_households="households",
        may_end=col("is_local")
        & ~(col("one_follower") & (col("households") >= _MIN_COLLOCATION_HOUSEHOLDS)),
        opens=(~col("is_local") | isnull("home"))
        & (col("contexts") >= _MIN_OPENER_CONTEXTS),
    )
    return reliable_checkpoint(
        vocabulary.join(_find_spelling_corrections(vocabulary), "word", "left").select(
            "word", *features
        )
    )


def _with_max_name_length(words: DataFrame, width: int) -> DataFrame:
    """Add ``longest``, the maximum word count of a name ending at each word of a run.

    A name can exceed ``width`` words only if enough households use each of its n-grams of that size. If the
    last n-gram is always followed by the same word, the name is pruned, as the longer phrase always wins.
    """
    run_window = Window.partitionBy("address_text", "district", "run").orderBy(
        "position"
    )
    ngram = array_join(
        collect_list("spelling").over(run_window.rowsBetween(1 - width, 0)), " "
    )
    words = reliable_checkpoint(
        words.withColumns(
            {"passage": ngram, "next": lead("spelling", 1, "").over(run_window)}
        )
    )
    ngram_aggs = named(
        shared=count_distinct(struct("district", "household")) >= MIN_HOUSEHOLDS,
        goes_on=(F.min("next") == F.max("next")) & (F.min("next") != ""),
    )
    shared_ngrams = reliable_checkpoint(
        words.groupBy("passage").agg(*ngram_aggs).filter("shared")
    )
    last_unshared = F.max(when(isnull("shared"), col("position")).otherwise(-1)).over(
        run_window
    )
    extra_words = when(~col("goes_on"), col("position") - last_unshared - 1).otherwise(
        0
    )
    return skew_aware_join(
        words, shared_ngrams, ["passage"], spread_by="address_text"
    ).withColumn("longest", width + extra_words)


def _extract_phrases(words: DataFrame, width: int) -> DataFrame:
    """Return one row per address and candidate phrase, in original (``written``) and normalized (``estate``) form.

    Phrases never span a name and a following note. Those over ``width`` words are pruned if they cannot be a new name.
    """
    address_window = Window.partitionBy("address_text", "district").orderBy("position")
    is_run_start = (col("previous") == "") | (
        col("opens") & lag("may_end", 1, False).over(address_window)
    )
    address_columns = ["address_text", "district", "household", "covered"]
    word_columns = ["position", "token", "spelling", "word_households"]
    runs = skew_aware_join(
        words, _build_vocabulary(words), ["word"], spread_by="address_text"
    ).select(
        *address_columns,
        *word_columns,
        count_if(is_run_start).over(address_window).alias("run"),
    )

    def build_phrase(span: Column) -> Column:
        written = _strip_word_prefix(array_join(span["token"], ""))
        estate = array_join(span["spelling"], " ")
        min_word_households = array_min(span["word_households"])
        return make_struct(
            position=span[0]["position"],
            written=written,
            estate=estate,
            rarest=min_word_households,
        )

    def build_phrases_ending_at(last_word: Column, index: Column) -> Column:
        lengths = sequence(lit(1), least(last_word["longest"], index + 1))
        return transform(
            lengths,
            lambda length: build_phrase(F.slice("words", index + 2 - length, length)),
        )

    return (
        _with_max_name_length(runs, width)
        .groupBy(*address_columns, "run")
        .agg(sort_array(collect_list(struct(*word_columns, "longest"))).alias("words"))
        .select(
            *address_columns,
            inline(flatten(transform("words", build_phrases_ending_at))),
        )
    )


def extract_estate_names(addresses: DataFrame, known_regions: DataFrame) -> DataFrame:
    """Return each uncovered address with its ``orders`` and its most common ``estate`` and ``written`` form, if any.

    Only the longest match at each start position counts, so "Garden" does not outrank "Garden Court".
    It must also be the longest match for several households, so a single "Garden Xyz" does not make "Garden" a name.
    """
    # A known name counts even if only one household uses it.
    (width,) = known_regions.agg(
        greatest(F.max(size(split("estate", " "))), lit(_PASSAGE_WORDS))
    ).first()
    phrases = reliable_checkpoint(
        _extract_phrases(reliable_checkpoint(_words(addresses)), width)
    )
    is_uncovered = ~col("covered")
    known_names = known_regions.select("estate", lit(True).alias("is_known")).distinct()
    is_name = isnotnull("is_known") | (
        col("is_local") & is_uncovered & (col("households") >= MIN_HOUSEHOLDS)
    )
    names = (
        _compute_coverage_stats(phrases, "estate")
        .join(known_names, "estate", "left")
        .filter(is_name)
    )
    names = reliable_checkpoint(names.select("estate", "households", "is_known"))
    sort_key = make_struct(
        rarity=-col("households"),
        position="position",
        estate="estate",
        written="written",
    )
    longest_matches = reliable_checkpoint(
        skew_aware_join(
            phrases.filter(is_uncovered),
            names,
            ["estate"],
            spread_by="address_text",
            how="inner",
        )
        .filter(
            isnotnull("is_known")
            | (col("households") * 100 >= col("rarest") * _MIN_COHESION_PCT)
        )
        .groupBy("address_text", "household", "position")
        .agg(
            max_by(
                struct("estate", "is_known", sort_key.alias("preference")),
                F.length("estate"),
            ).alias("name")
        )
        .select("address_text", "household", "name.*")
    )
    is_confirmed = (count_distinct("household") >= MIN_HOUSEHOLDS) | F.max("is_known")
    confirmed_names = reliable_checkpoint(
        longest_matches.groupBy("estate")
        .agg(is_confirmed.alias("stands"))
        .filter("stands")
    )
    mentions = skew_aware_join(
        longest_matches,
        confirmed_names,
        ["estate"],
        spread_by="address_text",
        how="inner",
    )
    return (
        union_by_name(
            addresses.filter(is_uncovered).select("address_text", "orders"), mentions
        )
        .groupBy("address_text")
        .agg(*named(orders=F.sum("orders"), vote=F.min("preference")))
        .select("address_text", "orders", "vote.estate", "vote.written")
    )
