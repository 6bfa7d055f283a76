"""Detect benchmark contamination, including items with substituted numbers, names and units.

Texts are normalized to templates: numbers, names and units become typed placeholders, and
all-caps words are lowercased. Sliding windows over the document templates are joined to those of
the benchmark items by hash. Matching windows with the same offset form an alignment, which counts
only if its slots are consistent: the item's names and units must map one-to-one to the
document's. Numbers may change freely, and a window with no substitutions always counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.llm.columns import text_or_empty
from signalflow.plans.lookups import Lookup

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, data and currency.
UNIT_SYMBOLS = """
    mm cm m km ft yd mi mg g kg oz lb lbs ml mL l gal ms sec min hr hrs mph kph ° celsius fahrenheit
    kb kB mb gb tb % percent $ € £ ¥ usd eur gbp yen foot feet inch inches
""".split()
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year degree byte cent dollar euro rupee
""".split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]

_CAPITALISED = r"\p{Lu}\p{Ll}"
# Consecutive capitalised words form a single name token, represented by the last word.
_TOKEN = (
    rf"(?:{_CAPITALISED}[\p{{L}}\p{{M}}]*+\s++(?={_CAPITALISED}))*+"
    r"([\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[\p{Sc}%°])"
)
# Title-case heuristic: four or more capitalised words, with up to three short words after each.
_TITLE_CASE = r"\p{Lu}\S*+(?:\P{L}++(?:\p{Ll}{1,3}+\P{L}++){0,3}+\p{Lu}\S*+){3,}+"


def tokens(text: Column) -> Column:
    """Tokenize text into words, numbers and unit symbols, dropping punctuation."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 1)


def to_template(words: Column | str) -> Column:
    """Replace numbers, units and capitalised words with typed placeholders.

    Most tokens start with a lowercase letter and need no placeholder. They pass through unchanged
    because case conversion is the most expensive step.
    """

    def normalize_token(word: Column) -> Column:
        lower = F.lower(word)
        return (
            F.when(
                _starts_in_range(word, "a", "z") & ~word.isin(*NUMBER_WORDS, *UNITS),
                word,
            )
            .when(_starts_in_range(word, "0", "9") | lower.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(UNITS), UNIT)
            .when(word.rlike(f"^{_CAPITALISED}"), NAME)
            .otherwise(lower)
        )

    return F.transform(words, normalize_token)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 3,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and item (`item_id`, `text`) it contains.

    A document contains an item if consistent alignments cover at least `min_tokens` of the item's
    tokens, or a `min_coverage` fraction of them. Returns `doc_id`, `item_id`, `matched_tokens`,
    `coverage` and `reparameterised`, which is true if any slot value differs from the item's.

    Matching ignores punctuation and whitespace, and also finds items in lower, upper or title
    case. An item shorter than the window must match in full. Windows with fewer than `min_words`
    distinct non-placeholder words are skipped as uninformative, so null, empty and all-number
    texts never match. Duplicate rows count once; different texts with the same id, including
    null, are reported together. Empty inputs give an empty result, and other columns are ignored.
    """
    index = Lookup.stored(_index(benchmark, window, min_words))
    widths = [row[0] for row in index.rows.select(F.size("shape")).distinct().collect()]
    windows = _sliding_windows(
        _text_variants(docs).select(
            "doc_id", F.xxhash64("text").alias("text_hash"), _tokens()
        ),
        F.lit(sorted(widths) or [window]),
        window,
    ).select("doc_id", "text_hash", "key", "place", "words")
    if not index.fits_broadcast:
        # The join keys alone may fit in a broadcast, so that only matching windows are shuffled.
        keys = Lookup.stored(index.rows.select("key").distinct())
        windows = keys.join_onto(windows, ["key"], "left_semi")
    alignments = _align(index.join_onto(windows, ["key"], "inner"))
    variant_matches = (
        alignments.groupBy("doc_id", "item_id", "spelling", "item_tokens")
        .agg(
            _collect_union("covered").alias("covered"),
            F.bool_or("changed").alias("changed"),
        )
        .withColumn("matched", F.size("covered"))
        .withColumn("coverage", F.col("matched") / F.col("item_tokens"))
        .filter((F.col("matched") >= min_tokens) | (F.col("coverage") >= min_coverage))
    )
    best_match = F.max(
        F.struct("coverage", "matched", (~F.col("changed")).alias("verbatim"))
    )
    return variant_matches.groupBy("doc_id", "item_id").agg(
        best_match["matched"].alias("matched_tokens"),
        best_match["coverage"].alias("coverage"),
        (~best_match["verbatim"]).alias("reparameterised"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Flag each row of `docs` using `find_leaks`.

    Returns `doc_id`, `contaminated`, the matched item count `n_items` and the maximum `coverage`.
    """
    leaks = (
        find_leaks(docs, benchmark, **match_options)
        .groupBy(_null_safe_id())
        .agg(F.count("*").alias("n_items"), F.max("coverage").alias("coverage"))
    )
    return (
        Lookup.stored(leaks)
        .join_onto(docs.select(_null_safe_id()), ["id"])
        .select(
            "id.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("coverage").alias("coverage"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **match_options) -> DataFrame:
    """Drop the rows of `docs` whose id is reported by `find_leaks`, preserving all columns."""
    leaked_ids = Lookup.stored(
        find_leaks(docs, benchmark, **match_options).select(_null_safe_id()).distinct()
    )
    keyed_docs = docs.select(_null_safe_id(), F.struct("*").alias("row"))
    return leaked_ids.join_onto(keyed_docs, ["id"], "left_anti").select("row.*")


def _starts_in_range(word: Column, min_char: str, max_char: str) -> Column:
    return (word >= min_char) & (word < chr(ord(max_char) + 1))


def _null_safe_id() -> Column:
    """Wrap `doc_id` in a struct to get a null-safe join key."""
    return F.struct("doc_id").alias("id")


def _text_variants(docs: DataFrame) -> DataFrame:
    """Emit each full `text`, plus a row with its title-case passages lowercased.

    Those passages would otherwise be tokenized as names.
    """
    titles = F.array_join(
        F.regexp_extract_all(text_or_empty(), F.lit(_TITLE_CASE), 0), " "
    )
    return docs.select(
        "doc_id", F.explode(F.array(text_or_empty(), F.lower(titles))).alias("text")
    )


def _tokens() -> Column:
    return tokens(text_or_empty()).alias("tokens")


def _collect_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _sliding_windows(texts: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Emit one row per window: 1-based `place`, `words`, template `shape` and its hash `key`."""
    position, width = F.col("place"), F.col("width")
    last_start = F.size("tokens") - width + 1
    # Hash the elements directly so that slices are computed only for the few matching windows.
    hash_inputs = (
        F.when(width > i, F.get("template", position + (i - 1)))
        for i in range(max_width)
    )
    return (
        texts.withColumn("template", to_template("tokens"))
        .withColumn("width", F.explode(widths))
        .withColumn(
            "place", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
        )
        .withColumn("words", F.slice("tokens", position, width))
        .withColumn("shape", F.slice("template", position, width))
        .withColumn("key", F.xxhash64(*hash_inputs))
    )


def _index(benchmark: DataFrame, window: int, min_words: int) -> DataFrame:
    case_variants = F.array(
        text_or_empty(), F.lower(text_or_empty()), F.upper(text_or_empty())
    )
    item_variants = benchmark.select(
        "item_id", F.explode(case_variants).alias("text")
    ).distinct()
    items = item_variants.select(
        "item_id", F.xxhash64("text").alias("spelling"), _tokens()
    )
    literal_words = F.array_except("shape", F.lit([NUMBER, NAME, UNIT]))
    return (
        _sliding_windows(
            items, F.array(F.least(F.size("tokens"), F.lit(window))), window
        )
        .filter(F.size(literal_words) >= max(min_words, 1))
        .select(
            "key",
            "item_id",
            "spelling",
            "shape",
            F.size("tokens").alias("item_tokens"),
            F.col("place").alias("item_place"),
            F.col("words").alias("item_words"),
        )
    )


def _align(matches: DataFrame) -> DataFrame:
    """Group matching windows into alignments and compute their valid `covered` positions.

    An alignment is never longer than its item.
    """
    slots = F.transform(
        "shape",
        lambda kind, i: F.struct(
            kind.alias("kind"),
            F.lower(F.col("item_words")[i]).alias("asked"),
            F.lower(F.get("words", i)).alias("found"),
        ),
    )

    def has_substitution(slot_array: Column | str) -> Column:
        return F.exists(slot_array, lambda slot: slot.asked != slot.found)

    start = F.col("item_place")
    positions = F.sequence(start, start + F.size("shape") - 1)
    pair_keys = ["doc_id", "text_hash", "item_id", "spelling", "item_tokens"]
    alignments = matches.groupBy(
        *pair_keys, (F.col("place") - start).alias("offset")
    ).agg(
        _collect_union(positions).alias("covered"),
        _collect_union(F.when(~has_substitution(slots), positions)).alias("copied"),
        _collect_union(
            F.filter(slots, lambda slot: slot.kind.isin(NUMBER, NAME, UNIT))
        ).alias("slots"),
    )
    bindings = F.filter("slots", lambda slot: slot.kind != NUMBER)
    n_item_values, n_doc_values = (
        F.size(F.array_distinct(bindings[field])) for field in ("asked", "found")
    )
    is_consistent = (n_item_values == F.size(bindings)) & (
        n_doc_values == F.size(bindings)
    )
    covered = F.when(is_consistent, F.col("covered")).otherwise(F.col("copied"))
    return alignments.withColumns(
        {"covered": covered, "changed": is_consistent & has_substitution("slots")}
    )
