"""Train and save the models, and score new rows with a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, desc, lit

from placefill.jobs.result import JobResult, finish_job
from placefill.learning import (
    address_extraction,
    business_match,
    classifier,
    lookup_priority,
)
from placefill.plans import pages as page_plans
from placefill.sources import inputs, outputs
from placefill.sources.scratch import materialize


def train_business_match(
    spark: SparkSession, verdicts: str, directory: str, lookups: str, output: str
) -> JobResult:
    """Train the business matching model on labelled pairs and compute an out-of-fold score for each pair.

    Writes ``output/model``, ``output/scores``, and the held-out metrics to ``output/quality``.
    """
    examples = _load_pair_examples(spark, verdicts, directory, lookups).withColumn(
        "label", col("same_business")
    )
    scored, model = classifier.cross_fit(examples, "cells")
    outputs.write_model(spark, model, f"{output}/model")
    scores, _ = outputs.write_table(
        _with_predictions(scored.drop("label")), f"{output}/scores"
    )
    return finish_job(
        "train_business_match",
        scores,
        **_write_metrics(scores, "same_business", output),
    )


def score_business_pairs(
    spark: SparkSession,
    pairs: str,
    directory: str,
    lookups: str,
    trained: str,
    output: str,
) -> JobResult:
    """Score ``entry_id``, ``line_id`` pairs with the model saved in the training output folder ``trained``."""
    scored = classifier.score(
        PipelineModel.load(f"{trained}/model"),
        _load_pair_examples(spark, pairs, directory, lookups),
    )
    scores, report = outputs.write_table(
        _with_predictions(scored),
        output,
        pairs=count("*"),
        matches=count_if("predicted"),
    )
    return finish_job("score_business_pairs", scores, **report)


def train_lookup_priority(
    spark: SparkSession, locations: str, directory: str, lookups: str, output: str
) -> JobResult:
    """Train a model to predict which postcodes have a member, and compute an out-of-fold score for each.

    Writes ``model``, ``quality`` and ``search_list`` under ``output``. The search list contains the
    unlabelled postcodes, sorted by descending score.
    """
    labels = lookup_priority.labels(inputs.read_lookups(spark, lookups))
    examples = lookup_priority.examples(
        inputs.read_loads(spark, locations), inputs.read_directory(spark, directory)
    )
    scored, model = classifier.cross_fit(examples.join(labels, "pc6", "left"), "pc6")
    outputs.write_model(spark, model, f"{output}/model")
    scores = materialize(scored.withColumnRenamed("label", "hit"))
    pending_count = _write_search_list(
        scores.filter(col("hit").isNull()), f"{output}/search_list"
    )
    metrics = _write_metrics(scores, "hit", output)
    return finish_job(
        "train_lookup_priority", scores, postcodes_to_search=pending_count, **metrics
    )


def rank_postcodes(
    spark: SparkSession, locations: str, directory: str, trained: str, output: str
) -> JobResult:
    """Rank the postcodes of new locations with the model saved in ``trained`` and write them as a search list."""
    examples = lookup_priority.examples(
        inputs.read_loads(spark, locations), inputs.read_directory(spark, directory)
    )
    scores = materialize(
        classifier.score(PipelineModel.load(f"{trained}/model"), examples)
    )
    return finish_job(
        "rank_postcodes", scores, postcodes_to_search=_write_search_list(scores, output)
    )


def train_address_extraction(spark: SparkSession, pages: str, output: str) -> JobResult:
    """Train the address extraction model on pages the rules can parse, and apply it to the remaining pages.

    Writes ``output/model``, ``output/gazetteer`` and ``output/addresses``.
    """
    parsed_pages = _read_pages(spark, pages, hold_out=True)
    is_training = address_extraction.is_training_row()
    gazetteer, _ = outputs.write_table(
        address_extraction.build_gazetteer(parsed_pages), f"{output}/gazetteer"
    )
    examples = address_extraction.candidates(
        parsed_pages.filter(is_training), gazetteer
    )
    model = classifier.fit(examples, "url", address_extraction.REG_PARAMS)
    outputs.write_model(spark, model, f"{output}/model")
    scored = classifier.score(
        model,
        address_extraction.candidates(
            parsed_pages.filter(~is_training), gazetteer, model
        ),
    )
    return _write_addresses(
        "train_address_extraction", parsed_pages, scored, f"{output}/addresses"
    )


def extract_addresses(
    spark: SparkSession, pages: str, trained: str, output: str
) -> JobResult:
    """Extract each page's address with the rules, falling back to the model saved in ``trained``."""
    parsed_pages = _read_pages(spark, pages, hold_out=False)
    gazetteer = spark.read.parquet(f"{trained}/gazetteer")
    model = PipelineModel.load(f"{trained}/model")
    scored = classifier.score(
        model,
        address_extraction.candidates(
            parsed_pages.filter("truth IS NULL"), gazetteer, model
        ),
    )
    return _write_addresses("extract_addresses", parsed_pages, scored, output)


def _load_pair_examples(
    spark: SparkSession, pairs: str, directory: str, lookups: str
) -> DataFrame:
    return business_match.examples(
        inputs.read_verdicts(spark, pairs),
        inputs.read_directory(spark, directory),
        inputs.read_lookups(spark, lookups),
    )


def _with_predictions(scored: DataFrame) -> DataFrame:
    return scored.drop("cells").withColumn("predicted", col("score") >= 0.5)


def _write_search_list(scores: DataFrame, path: str) -> int:
    return outputs.write_csv(
        scores.select("pc6", "score").orderBy(desc("score"), "pc6"), path
    )


def _write_metrics(
    scores: DataFrame, label_col: str, output: str
) -> dict[str, float | None]:
    metrics = classifier.quality(scores, label_col)
    metric_cols = (
        lit(value).cast("string").alias(name) for name, value in metrics.items()
    )
    outputs.write_csv(
        scores.sparkSession.range(1, numPartitions=1).select(*metric_cols),
        f"{output}/quality",
    )
    return metrics


def _read_pages(spark: SparkSession, pages: str, hold_out: bool) -> DataFrame:
    return materialize(
        address_extraction.parse_pages(
            page_plans.get_current_pages(inputs.read_pages(spark, pages)), hold_out
        )
    )


def _write_addresses(
    job_name: str, parsed_pages: DataFrame, scored: DataFrame, path: str
) -> JobResult:
    addresses, report = outputs.write_table(
        address_extraction.resolve_page_addresses(
            parsed_pages, address_extraction.select_best_addresses(scored)
        ),
        path,
        pages=count("*"),
        by_rules=count_if(col("source") == "rules"),
        by_model=count_if(col("source") == "model"),
        held_out_accuracy=avg(col("agrees").cast("int")),
    )
    return finish_job(job_name, addresses, **report)
