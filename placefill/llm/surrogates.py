"""Replace personal data and secrets by keyed lookalikes; built-in functions only.

Text with stand-ins still reads as text, which masks such as ``[EMAIL]`` do not. Throughout a corpus, all
spellings of one value get the same surrogate, different values get different ones, and no surrogate is a value
that the corpus really holds. Given names are the exception to the last: they trade places within their gender and
script.

A value's first surrogate follows from the key alone, so it is drawn where the text lies. A check over the distinct
values of the whole corpus finds the few that collide and draws again; only those are joined back. Intermediate
tables hold keyed digests and surrogates, never a value that was found.
"""

import hashlib
import hmac
import json
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    from_json,
    inline,
    lit,
    map_from_entries,
    row_number,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from placefill.functions import columns
from placefill.functions.arrays import bind
from placefill.llm import lookalikes, personal_data, rows
from placefill.llm.personal_data import GIVEN_NAME, GIVEN_NAMES
from placefill.operators.lookup import Lookup
from placefill.sources.scratch import materialize, materialize_measured

# After so many collisions in a row a shape counts as used up, and distinctness wins over format.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def replace(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The documents with surrogates in their whole ``text``, and ``replaced``: the kind of each mention, in order.

    Whoever has the key can test guesses of a value, and a digest of it stands in the query plan; so guard the
    event logs like the key. The same key and corpus give the same result. The default key is a digest of all texts,
    which takes the raw corpus to know; give a key to have the same surrogates in several corpora.

    Everything but the mentions stays to the byte. A null text stays null and an empty one empty, with nothing
    replaced. Repeated rows stay, with equal texts; ids play no part. Other columns stay, but for a namesake of
    ``replaced``. An empty table stays empty.
    """
    keyed = _SurrogateGenerator(key or _corpus_digest(docs))
    texts = rows.wrap_rows(
        docs, text=col("text"), text_id=keyed.digest(lit("text"), col("text"))
    )
    found = _generate_initial_surrogates(texts, keyed)
    redrawn = _resolve_collisions(found.drop("text_id").distinct(), keyed)
    if redrawn is None:
        texts = texts.withColumn("redrawn", lit(None).cast("map<string, string>"))
    else:
        affected = Lookup.build(redrawn, "value_id").attach(
            found.select("text_id", "value_id"), "inner"
        )
        pairs = collect_set(struct("value_id", "surrogate")).alias("pairs")
        texts = Lookup.build(affected.groupBy("text_id").agg(pairs), "text_id").attach(
            texts
        )
        texts = texts.withColumn("redrawn", map_from_entries("pairs"))
    return rows.unwrap_rows(
        texts, _replace_mentions(col("text"), col("redrawn"), keyed)
    )


class _SurrogateGenerator:
    """All that depends on the key."""

    def __init__(self, key: str):
        self._secret = hashlib.sha256(key.encode()).hexdigest()

    def digest(self, kind: Column, plain: Column) -> Column:
        """128 bits that stand for a value and do not give it away."""
        return substring(
            sha2(concat_ws(":", lit(self._secret), kind, plain), 256), 1, 32
        )

    def first_draw(self, mention: Column) -> Column:
        """``value_id, kind, surrogate`` for a mention."""
        kind = mention["kind"]

        def drawn(plain: Column, value_id: Column) -> Column:
            traded = when(kind == GIVEN_NAME, self._given_names()[plain])
            surrogate = traded.otherwise(lookalikes.draw(kind, plain, value_id))
            return columns.struct(value_id=value_id, kind=kind, surrogate=surrogate)

        return bind(
            lookalikes.plain(kind, mention["value"]),
            lambda plain: bind(
                self.digest(kind, plain), lambda value_id: drawn(plain, value_id)
            ),
        )

    def _given_names(self) -> Column:
        """A map from each given name to the next of its gender and script, in a ring that the key orders."""
        successors = {}
        for names in GIVEN_NAMES.values():
            ring = sorted(
                names,
                key=lambda name: hmac.digest(
                    self._secret.encode(), name.encode(), "sha256"
                ),
            )
            successors.update(zip(ring, ring[1:] + ring[:1]))
        return from_json(lit(json.dumps(successors)), "map<string, string>")


def _corpus_digest(docs: DataFrame) -> str:
    """Two sums of 60 bits of each text's SHA-256, which no order or partitioning changes."""
    sums = (
        F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(28, 0)"))
        for start in (1, 16)
    )
    return ":".join(
        map(str, docs.select(sha2("text", 256).alias("digest")).agg(*sums).first())
    )


def _generate_initial_surrogates(
    texts: DataFrame, keyed: _SurrogateGenerator
) -> DataFrame:
    """``text_id, value_id, kind, surrogate`` for every mention that could collide."""
    text = col("text")
    draws = transform(
        personal_data.mentions(text, personal_data.build_mention_pattern(text)),
        keyed.first_draw,
    )
    return materialize(
        texts.select("text_id", inline(draws)).filter(col("kind") != GIVEN_NAME)
    )


def _resolve_collisions(
    pending: DataFrame, keyed: _SurrogateGenerator
) -> DataFrame | None:
    """``value_id, surrogate`` for the distinct values that had to give up their first draw, if there are any.

    A surrogate goes to the claimant with the smallest id, unless it is a real value or was given out before.
    """
    pending = materialize(pending)
    taken = pending.select(col("value_id").alias("claim"))
    redrawn = []
    kind = col("kind")
    surrogate = col("surrogate")
    for draws in count(1):
        claims = pending.withColumn("claim", keyed.digest(kind, surrogate)).unionByName(
            taken, allowMissingColumns=True
        )
        first = (
            row_number().over(
                Window.partitionBy("claim").orderBy(asc_nulls_first("value_id"))
            )
            == 1
        )
        judged = claims.withColumn("won", first).dropna(subset="value_id")
        judged, measured = materialize_measured(judged, lost=count_if(~col("won")))
        if draws > 1:
            redrawn.append(judged.filter("won").select("value_id", "surrogate"))
        if not measured["lost"]:
            return reduce(DataFrame.unionByName, redrawn) if redrawn else None
        taken = taken.unionByName(judged.filter("won").select("claim"))
        model = (
            surrogate
            if draws < MAX_FORMAT_PRESERVING_ATTEMPTS
            else lookalikes.extend_template(kind, surrogate)
        )
        anew = lookalikes.draw(kind, model, concat("value_id", lit(f":{draws}")))
        pending = judged.filter("NOT won").select(
            "value_id", "kind", anew.alias("surrogate")
        )


def _replace_mentions(
    text: Column, redrawn: Column, keyed: _SurrogateGenerator
) -> Column:
    def stand_in(mention: Column) -> Column:
        final = bind(
            keyed.first_draw(mention),
            lambda draw: coalesce(redrawn[draw["value_id"]], draw["surrogate"]),
        )
        worn = bind(
            final,
            lambda surrogate: lookalikes.apply_mention_format(
                mention["kind"], surrogate, mention["value"]
            ),
        )
        return concat(mention["lead"], worn)

    def result(pattern: Column, mentions: Column) -> Column:
        rewritten = lookalikes.interleave(
            split(text, pattern), transform(mentions, stand_in)
        )
        return columns.struct(
            text=when(size(mentions) > 0, rewritten).otherwise(text),
            replaced=coalesce(mentions["kind"], array()),
        )

    return bind(
        personal_data.build_mention_pattern(text),
        lambda pattern: bind(
            personal_data.mentions(text, pattern),
            lambda mentions: result(pattern, mentions),
        ),
    )
