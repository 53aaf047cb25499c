"""Extract addresses from layouts the rules miss, using a model trained on pages the rules can parse.

No manual labelling is needed. A complete head office block provides a page's ground truth address, which is
often repeated in a sentence or table on the same page. Every postcode on a page is therefore a candidate, as is
every token span before it that ends in a house number, and every name after it. Candidate spans are limited
only by line breaks, separators and running prose, and are labelled by whether they match the block's value. The
model learns the form and context of streets and towns, and which postcodes only belong to a footer or a
PO box.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from placefill.functions import (
    addresses,
    arrays,
    columns,
    company_fields,
    markup,
    postcodes,
    streets,
    text,
)
from placefill.learning import classifier
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import last_per_key
from placefill.operators.sizing import spread
from placefill.plans import pages as page_plans

REG_PARAMS = (1e-4, 1e-3)
FIELDS = ("street", "postcode", "town")

# One in this many parseable pages that repeat their address is held out for evaluation, with its block masked.
HOLD_OUT_EVERY = 5

# Minimum score to accept a candidate. Once the postcode is accepted, its street and town need only be plausible.
_SCORE_THRESHOLDS = {"street": 0.1, "postcode": 0.5, "town": 0.1}

# Looser than the rules' pattern: any case and spacing. Scanning for a digit is much faster than for a word boundary.
_POSTCODE = r"(?U)[0-9](?<=\b[0-9])[0-9]{3} ?[A-Za-z]{2}\b"
_LINE_BREAK = "¶"
_BOUNDARY_TOKEN = "edge"
_SEPARATORS = [_LINE_BREAK, *",:;|().-"]
# A full stop ends a sentence at the end of a line or after a word too long to be an abbreviation like "St.".
_PUNCTUATION = rf"[,:;|().](?:(?<!\.)|(?= {_LINE_BREAK})|(?<=\p{{L}}{{3}}\.)(?!\S))"

# Number of tokens on each side of a postcode that are used as its features.
_CONTEXT_WINDOW = 3
_GAP_THRESHOLDS = (4, 8, 16)


def parse_pages(pages: DataFrame, hold_out: bool) -> DataFrame:
    """Return ``url, truth, held_out, mentions``: the rule-based address, if reliable, and every postcode in context.

    A postcode's context is all text up to the adjacent postcodes. On held-out pages it excludes the address block.
    """
    rows, page = page_plans.parsed(pages)
    truth = col("truth")
    lines = col("lines")
    block = col("block")

    def keep_if_complete(address: Column) -> Column:
        is_title = lower(address["street"]).startswith(
            company_fields.HEAD_OFFICE.lower()
        )
        return when(
            address["town"].isNotNull()
            & streets.house_number(address["street"]).isNotNull()
            & ~is_title,
            address,
        )

    def extract_mentions(page_text: Column) -> Column:
        return arrays.bind(
            transform(split(page_text, _POSTCODE), _words),
            lambda segments: transform(
                regexp_extract_all(page_text, lit(_POSTCODE), 0),
                lambda raw_postcode, i: columns.struct(
                    written=raw_postcode,
                    before=reverse(segments[i]),
                    after=segments[i + 1],
                ),
            ),
        )

    def keep_if_address_repeated(remaining: Column) -> Column:
        return when(
            (remaining != lines)
            & remaining.contains(truth["street"])
            & remaining.contains(truth["town"]),
            remaining,
        )

    is_sampled = lit(hold_out) & (
        pmod(xxhash64("url", lit(0)), lit(HOLD_OUT_EVERY)) == 0
    )
    block_text = concat_ws(
        "\n",
        lit(""),
        addresses.extract_street_line(block),
        addresses.extract_postcode_line(block),
        lit(""),
    )
    masked_text = when(
        is_sampled,
        arrays.bind(replace(lines, block_text, lit("\n")), keep_if_address_repeated),
    )
    full_text = replace(coalesce("hidden", lines), lit("\n"), lit(f" {_LINE_BREAK} "))
    rendered_text = concat(lit("\n"), markup.rendered_phrases(page))
    return (
        rows.select(
            "url",
            rendered_text.alias("lines"),
            company_fields.block(page).alias("block"),
        )
        .withColumn(
            "truth", arrays.bind(company_fields.block_address(block), keep_if_complete)
        )
        .withColumn("hidden", masked_text)
        .withColumns(
            {
                "held_out": isnotnull("hidden"),
                "mentions": arrays.bind(full_text, extract_mentions),
            }
        )
        .select("url", "truth", "held_out", "mentions")
    )


def is_training_row() -> Column:
    """Return whether a row of :func:`parse_pages` is in the training set. The model scores the other rows."""
    return col("truth").isNotNull() & ~col("held_out")


def build_gazetteer(parsed_pages: DataFrame) -> DataFrame:
    """Return ``field, name, pages``: the number of training pages for each street and town name."""
    training_pages = parsed_pages.filter(is_training_row())
    names_by_field = create_map(
        lit("street"),
        streets.extract_street_name("truth.street"),
        lit("town"),
        text.normalize("truth.town"),
    )
    names = training_pages.select(explode(names_by_field).alias("field", "name"))
    return names.groupBy("field", "name").agg(count("*").alias("pages"))


def candidates(
    parsed_pages: DataFrame, gazetteer: DataFrame, model: PipelineModel | None = None
) -> DataFrame:
    """Return candidates as ``url, mention, field, value, traits, label``. Only training pages have labels.

    If the scoring ``model`` is given, prune the streets and towns that could not be selected at any score.
    """
    truth = when(~col("held_out"), col("truth"))
    mentions = parsed_pages.select(
        "url", truth.alias("truth"), posexplode("mentions").alias("mention", "found")
    ).withColumn("postcode", postcodes.normalize_compact("found.written"))
    # Discount a page's own contribution to the gazetteer to avoid label leakage. Mask the gazetteer feature on
    # half of the training pages so that the model also generalizes to unseen streets and towns.
    own_count = when(col("true_name") == col("name"), 1).otherwise(0)
    is_masked = col("truth").isNotNull() & (pmod(F.hash("url"), lit(2)) == 0)
    gazetteer_status = (
        when(is_masked, "unasked")
        .when(col("pages") > own_count, "known")
        .otherwise("unknown")
    )
    # Streets and towns next to another postcode belong to another address, so they are not valid negative examples.
    eligible_mentions = mentions.filter(
        col("truth").isNull() | (col("postcode") == col("truth.postcode"))
    )
    if model is not None:
        eligible_mentions = _filter_eligible_mentions(eligible_mentions, model)
    matches_truth = lower("value") == lower("true_value")
    word_spans = (
        Lookup.build(gazetteer, "field", "name")
        .attach(_word_spans(eligible_mentions))
        .withColumns(
            {
                "traits": concat("traits", _field_features(familiar=gazetteer_status)),
                "label": matches_truth,
            }
        )
    )
    output_cols = ("url", "mention", "field", "value", "traits", "label")
    return (
        _postcode_spans(mentions)
        .select(*output_cols)
        .union(word_spans.select(*output_cols))
    )


def select_best_addresses(scored: DataFrame) -> DataFrame:
    """Return the best address as ``url, found, confidence, addresses`` for each page with an accepted postcode.

    ``addresses`` counts the distinct accepted postcodes. The street and town always come from the same
    mention as the selected postcode.
    """

    def best_candidate(field: str) -> Column:
        is_accepted = (col("field") == field) & (
            col("score") >= _SCORE_THRESHOLDS[field]
        )
        return F.max(when(is_accepted, struct("score", "value"))).alias(field)

    per_mention = (
        scored.groupBy("url", "mention")
        .agg(*map(best_candidate, FIELDS))
        .filter(col("postcode").isNotNull())
    )
    scored_addresses = per_mention.select(
        "url",
        "mention",
        struct(*(col(field)["value"].alias(field) for field in FIELDS)).alias("found"),
        (sum(zeroifnull(col(field)["score"]) for field in FIELDS) / len(FIELDS)).alias(
            "confidence"
        ),
    )
    address_count = size(collect_set("found.postcode"))
    return last_per_key(
        scored_addresses,
        ["url"],
        ["confidence", -col("mention")],
        addresses=address_count,
    ).drop("mention")


def resolve_page_addresses(
    parsed_pages: DataFrame, best_addresses: DataFrame
) -> DataFrame:
    """Return each page's address and its ``source``: 'rules' if reliable, otherwise 'model', otherwise null.

    A page with multiple addresses is treated as a listing and gets no prediction. For held-out pages, ``agrees``
    indicates whether the prediction made with the block masked exactly matches the rule-based address.
    """
    truth = col("truth")
    prediction = when(col("addresses") == 1, col("found"))
    resolved = coalesce(truth, prediction)
    return parsed_pages.join(best_addresses, "url", "left").select(
        "url",
        *(resolved[field].alias(field) for field in FIELDS),
        when(truth.isNotNull(), "rules")
        .when(prediction.isNotNull(), "model")
        .alias("source"),
        when(truth.isNull() & prediction.isNotNull(), col("confidence")).alias(
            "confidence"
        ),
        zeroifnull("addresses").alias("addresses"),
        when(truth.isNotNull() & col("held_out"), truth.eqNullSafe(prediction)).alias(
            "agrees"
        ),
    )


def _words(stretch: Column) -> Column:
    return array_remove(split(regexp_replace(stretch, _PUNCTUATION, " $0 "), " "), "")


def _word_shape(words: Column) -> Column:
    """Return the word shape, e.g. 'Aa Aa 9a' for 'Oude Rokweg 12a'."""
    for pattern, symbol in (
        (r"[\p{Ll}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        ("[0-9]+", "9"),
    ):
        words = regexp_replace(words, pattern, symbol)
    return words


def _field_features(**values: Column) -> Column:
    """Build a 'field:name:value' feature per value, so that a single model has separate weights for each field."""
    return array(
        *(
            concat_ws(":", "field", lit(name), value.cast("string"))
            for name, value in values.items()
        )
    )


def _postcode_spans(mentions: DataFrame) -> DataFrame:
    def context_features(side: str) -> Column:
        return transform(
            F.slice(f"found.{side}", 1, _CONTEXT_WINDOW),
            lambda word: concat(
                lit(f"postcode:{side}:"), regexp_replace(lower(word), "[0-9]+", "9")
            ),
        )

    spans = mentions.withColumns({"field": lit("postcode"), "value": col("postcode")})
    features = concat(
        context_features("before"),
        context_features("after"),
        _field_features(shape=_word_shape(col("found.written"))),
    )
    return spans.withColumns(
        {"traits": features, "label": col("postcode") == col("truth.postcode")}
    )


def _filter_eligible_mentions(mentions: DataFrame, model: PipelineModel) -> DataFrame:
    """Keep the accepted mentions on pages where the model accepts exactly one distinct postcode."""
    scored = classifier.score(model, _postcode_spans(mentions))
    accepted = scored.filter(col("score") >= _SCORE_THRESHOLDS["postcode"]).select(
        *mentions.columns
    )
    page_window = Window.partitionBy("url")
    has_single_postcode = F.min("postcode").over(page_window) == F.max("postcode").over(
        page_window
    )
    return (
        spread(accepted, "url")
        .withColumn("is_alone", has_single_postcode)
        .filter("is_alone")
        .drop("is_alone")
    )


def _context_words(mentions: DataFrame) -> DataFrame:
    """Explode each mention into a 'street' row for the tokens before the postcode and a 'town' row for those after.

    ``side`` holds the tokens, nearest first.
    """

    def build_context(field: str, tokens_col: str, true_name: Column) -> Column:
        return columns.struct(
            field=lit(field),
            side=col(tokens_col),
            true_value=col("truth")[field],
            true_name=true_name,
        )

    def token_role(word: Column, shape: Column) -> Column:
        # Treat all separators, and the postcode itself, as the same boundary token, since layouts differ most there.
        return (
            when(word.isin(_SEPARATORS), _BOUNDARY_TOKEN)
            .when(word.rlike(r"\A\p{L}{1,3}\z"), lower(word))
            .otherwise(shape)
        )

    street = build_context(
        "street", "found.before", streets.extract_street_name("truth.street")
    )
    town = build_context("town", "found.after", text.normalize("truth.town"))
    return (
        mentions.select(
            "url", "truth", "mention", "postcode", inline(array(street, town))
        )
        .withColumn("shapes", split(_word_shape(array_join("side", " ")), " "))
        .withColumn("roles", zip_with("side", "shapes", token_role))
    )


def _remaining_run_lengths(end_flags: Column) -> Column:
    """Count the tokens from each token to the end of its run, inclusive, in a single pass."""
    markers = array_join(
        transform(end_flags, lambda is_end: when(is_end, "|").otherwise("-")), ""
    )
    return flatten(
        transform(
            split(markers, r"\|"), lambda run: sequence(F.length(run) + 1, lit(1))
        )
    )


def _word_spans(mentions: DataFrame) -> DataFrame:
    """Generate the candidate street and town spans around each postcode, with their ``value`` and ``traits``."""
    is_street = col("field") == "street"
    shapes = col("shapes")
    roles = col("roles")

    def role_at(index: Column) -> Column:
        return coalesce(get(roles, index), lit(_BOUNDARY_TOKEN))

    def spans_from(gap: Column, run_lengths: Column) -> Column:
        def build_span(length: Column) -> Column:
            tokens = F.slice("side", gap + 1, length)
            value = array_join(when(is_street, reverse(tokens)).otherwise(tokens), " ")
            return columns.struct(
                value=value,
                gap=gap,
                inner=role_at(gap - 1),
                outer=role_at(gap + length),
            )

        is_number = role_at(gap).startswith("9")
        is_suffix = role_at(gap + 1).startswith("9") & role_at(gap).rlike("^.{1,3}$")
        is_name_start = (role_at(gap - 1) == _BOUNDARY_TOKEN) | (
            shapes[gap].contains("A") & ~role_at(gap - 1).contains("A")
        )
        min_length = (
            when(~is_street, when(is_name_start, 1))
            .when(is_number, 2)
            .when(is_suffix, 3)
        )
        remaining_length = get(run_lengths, gap + min_length - 1)
        is_within_bounds = (role_at(gap) != _BOUNDARY_TOKEN) & (
            role_at(gap + min_length - 1) != _BOUNDARY_TOKEN
        )
        return when(
            is_within_bounds,
            transform(
                arrays.span(min_length, min_length + remaining_length), build_span
            ),
        ).otherwise(array())

    # A name cannot extend past a separator, another number, or a long lowercase word.
    end_flags = transform(
        "side",
        lambda word, i: (role_at(i + 1) == _BOUNDARY_TOKEN)
        | word.rlike(r"\A(?:[0-9]|\p{Ll}{4,}\z)"),
    )
    spans = arrays.bind(
        _remaining_run_lengths(end_flags),
        lambda run_lengths: transform(
            roles, lambda _, gap: spans_from(gap, run_lengths)
        ),
    )
    first_word, last_word = (substring_index("value", " ", end) for end in (1, -1))
    features = _field_features(
        has_prose=col("value").rlike(r"(?<!\S)\p{Ll}{4}"),
        has_number=col("value").rlike("[0-9]"),
        first_shape=_word_shape(first_word),
        last_shape=_word_shape(last_word),
        ending=right(when(is_street, col("name")).otherwise(lower(first_word)), lit(3)),
        last_ending=right("name", lit(3)),
        inner=col("inner"),
        outer=col("outer"),
        distance=sum(
            (col("gap") >= threshold).cast("int") for threshold in _GAP_THRESHOLDS
        ),
    )
    return (
        _context_words(mentions)
        .select("*", inline(flatten(spans)))
        .withColumn(
            "name",
            when(is_street, streets.extract_street_name("value")).otherwise(
                lower("value")
            ),
        )
        .withColumn("traits", features)
    )
