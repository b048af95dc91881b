"""The command line: one subcommand per job. Every path may be local or on any file system that Spark reads."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from pricewright.execution import repartition_if_small
from pricewright.operators.encoders import GridEncoder, OnnxEncoder
from pricewright.operators.pictures import Encoder
from pricewright.operators.tfidf import collect_stop_words
from pricewright.plans.baseline import run_baseline, train_baseline
from pricewright.plans.downloads import download_pictures, fetch_catalog_links
from pricewright.plans.ingest import ingest_folder
from pricewright.plans.picture_embedding import (
    embed_stored_pictures,
    load_picture_vectors,
)
from pricewright.plans.quality import audit_catalog, audit_deliveries
from pricewright.plans.repricing import MultimodalPricer
from pricewright.plans.training import TrainingSettings
from pricewright.plans.workflow import STAGES, GivenVectors, OwnPictures, Workflow
from pricewright.schemas import RAW_LISTING_SCHEMA, TRAIN_LISTING_SCHEMA, TABLE_SCHEMAS
from pricewright.session import build_session
from pricewright.sources import storage
from pricewright.sources.csv_folder import read_records, stream_lines
from pricewright.sources.exports import read_csv, to_json, write_csv
from pricewright.sources.folders import list_folder, select_files
from pricewright.sources.picture_store import PictureFolder, PictureStore, PictureTable
from pricewright.sources.tables import read_table, stream_parquet
from pricewright.sources.transports import (
    MAX_IN_FLIGHT,
    HttpTransport,
    ReplayTransport,
    Transport,
)
from pricewright.streaming.catalog import CatalogIngest, CatalogProfile, ProductFeatures
from pricewright.streaming.job import StreamJob
from pricewright.streaming.models import EarlyStopping, PriceScoring
from pricewright.streaming.pictures import LinkFetch, ImageEmbeddings
from pricewright.streaming.sinks import BATCH_COLUMN

Options = argparse.Namespace
MAX_DISPLAY_ROWS = 50
STREAM_JOBS = ("ingest", "profile", "features", "fetch", "embed", "stopping", "price")


def ingest(spark: SparkSession, options: Options) -> None:
    """Load a CSV file, or a folder of them, into a catalog table."""
    catalog = ingest_folder(
        spark,
        options.csv,
        options.catalog,
        options.schema,
        options.row_limit,
        options.strict,
    )
    print(f"Loaded {catalog.count()} listings")


def inspect(spark: SparkSession, options: Options) -> None:
    """Report on a CSV file, or on each in a folder, by its own columns."""
    profiles = audit_deliveries(read_records(spark, options.csv), options.output)
    profiles.select("file_name", "row_count", "column_names", "missing_counts").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def audit(spark: SparkSession, options: Options) -> None:
    """Write the data-quality report of a catalog and of a folder of pictures named like their links."""
    files = select_files(list_folder(spark, options.pictures))
    print(to_json(audit_catalog(_read_catalog(spark, options), files, options.output)))


def fetch(spark: SparkSession, options: Options) -> None:
    """Fetch each distinct picture link of a catalog once, into a table keyed by link."""
    bodies = fetch_catalog_links(
        _read_catalog(spark, options), options.output, _build_transport(spark, options)
    )
    bodies.groupBy("fetched").count().show()


def download(spark: SparkSession, options: Options) -> None:
    """Download each product's picture under its id. Run it again to retry the failures."""
    store = _build_image_store(spark, options)
    transport = _build_transport(spark, options)
    download_pictures(
        _read_catalog(spark, options), store, transport, options.failure_log
    ).groupBy("outcome").count().show()


def embed(spark: SparkSession, options: Options) -> None:
    """Embed the downloaded pictures, one vector per product."""
    storage.require_exists(spark, options.pictures, "picture store")
    vectors = embed_stored_pictures(
        _build_image_store(spark, options),
        options.output,
        _build_encoder(spark, options),
    )
    vectors.groupBy("is_placeholder").count().show()


def baseline(spark: SparkSession, options: Options) -> None:
    """Build the text features of a catalog and cross-validate the text-only price models on them."""
    train = repartition_if_small(_read_catalog(spark, options))
    stop_words = _load_stop_words(spark, options)
    if options.text_features:
        train_baseline(
            train,
            options.text_features,
            stop_words,
            options.output,
            _build_training_settings(options),
        )
    else:
        run_baseline(
            train, stop_words, options.output, _build_training_settings(options)
        )
    _show_scores(spark, options.output)


def price(spark: SparkSession, options: Options) -> None:
    """Go from two catalogs in CSV to final prices. Run it again to resume after a stop."""
    if options.vectors_by:
        images = GivenVectors(
            options.pictures, by_position=options.vectors_by == "position"
        )
    else:
        images = OwnPictures(
            _build_image_store(spark, options),
            _build_transport(spark, options),
            _build_encoder(spark, options),
        )
    workflow = Workflow(
        spark,
        options.train_csv,
        options.test_csv,
        options.output,
        images,
        _build_training_settings(options),
    )
    if options.stage:
        workflow.run_stage(options.stage)
    else:
        workflow.run()
        _show_scores(spark, f"{options.output}/prices")


def reprice(spark: SparkSession, options: Options) -> None:
    """Price a further catalog with the models that `price` saved, and the output of `embed` or a table of vectors."""
    pricer = MultimodalPricer.load(spark, options.workflow, options.calibrated)
    priced = pricer.price(
        repartition_if_small(_read_catalog(spark, options)),
        load_picture_vectors(spark, options.vectors),
    )
    write_csv(priced.select("sample_id", "price"), options.output)


def follow(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on what has arrived in a folder since its last run, or keep it running."""
    job, source = _build_stream_job(spark, options)
    if options.every:
        job.start(source, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(source).show(MAX_DISPLAY_ROWS)


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query, such as catalog.duplicate_listings, on a folder of input tables."""
    result = pkgutil.resolve_name(f"pricewright.queries.{options.name}")(
        spark, options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets `run` to its function."""
    hosts, store, encoder, training, pricer = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    hosts.add_argument(
        "--replies",
        help="table of recorded replies to answer from, in place of the network",
    )
    hosts.add_argument(
        "--max-in-flight",
        type=int,
        default=MAX_IN_FLIGHT,
        help="requests open at once, in all",
    )
    store.add_argument(
        "--loose",
        action="store_true",
        help="pictures is a folder of files, not a table",
    )
    encoder.add_argument(
        "--model",
        help="vision model in ONNX format; without one, colour grids stand in",
    )
    training.add_argument("--folds", type=int, default=TrainingSettings.n_folds)
    training.add_argument("--seed", type=int, default=TrainingSettings.seed)
    training.add_argument(
        "--round-limit",
        type=int,
        help="most trees per booster, in place of 1,000 to 2,000",
    )
    pricer.add_argument(
        "--calibrated",
        action="store_true",
        help="give calibrated prices, not the blend's own",
    )

    parser = argparse.ArgumentParser(
        "pricewright", description="Catalog pricing on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, arguments: str, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=shared
        )
        command.set_defaults(run=run)
        for name in arguments.split():
            command.add_argument(name)
        return command

    loading = add(ingest, "csv catalog")
    loading.add_argument(
        "--schema", default=RAW_LISTING_SCHEMA, help="columns to load, as DDL"
    )
    loading.add_argument("--row-limit", type=int, help="load only the first records")
    loading.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad file instead of skipping its records",
    )
    add(inspect, "csv output")
    add(audit, "catalog pictures output")
    add(fetch, "catalog output", hosts)
    add(download, "catalog pictures failure_log", hosts, store)
    add(embed, "pictures output", store, encoder)
    text_only = add(baseline, "catalog output", training)
    text_only.add_argument("--stop-words", help="text file with one word per line")
    text_only.add_argument(
        "--text-features",
        help="text features that an earlier run stored for this catalog",
    )
    pricing = add(
        price, "train_csv test_csv pictures output", hosts, store, encoder, training
    )
    pricing.add_argument(
        "--stage",
        choices=STAGES,
        help="run this stage alone, even if it has finished before",
    )
    pricing.add_argument(
        "--vectors-by",
        choices=("id", "position"),
        help="pictures is a table of finished vectors",
    )
    add(reprice, "catalog vectors workflow output", pricer)
    following = add(follow, "", hosts, store, encoder, pricer)
    following.add_argument("job", choices=STREAM_JOBS)
    following.add_argument(
        "source",
        help="CSV folder for ingest, picture store for embed, else a Parquet folder",
    )
    following.add_argument("output")
    following.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    following.add_argument(
        "--workflow", help="for the price job: the output of the price command"
    )
    following.add_argument(
        "--vectors",
        help="for the price job: the output of embed; by default the workflow's own",
    )
    add(query, "name tables").add_argument(
        "--output", help="new Parquet table for the result; else it is shown"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that `arguments`, or else the process's own, name."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _read_catalog(spark: SparkSession, options: Options) -> DataFrame:
    return read_table(spark, options.catalog, "catalog").drop("file_name", BATCH_COLUMN)


def _build_stream_job(
    spark: SparkSession, options: Options
) -> tuple[StreamJob, DataFrame]:
    output = options.output
    listings = partial(stream_parquet, spark, options.source, TRAIN_LISTING_SCHEMA)
    match options.job:
        case "ingest":
            return CatalogIngest(spark, output), stream_lines(spark, options.source)
        case "profile":
            return CatalogProfile(spark, output), listings()
        case "features":
            return ProductFeatures(spark, output), listings()
        case "fetch":
            return (
                LinkFetch(spark, output, _build_transport(spark, options)),
                listings(),
            )
        case "embed":
            store = (PictureFolder if options.loose else PictureTable)(
                spark, options.source
            )
            return (
                ImageEmbeddings(spark, output, _build_encoder(spark, options)),
                store.arrivals(),
            )
        case "stopping":
            return EarlyStopping(spark, output), stream_parquet(
                spark, options.source, TABLE_SCHEMAS["loss_log"]
            )
        case _:
            if not options.workflow:
                raise SystemExit("The price job needs --workflow")
            pricer = MultimodalPricer.load(spark, options.workflow, options.calibrated)
            vectors = load_picture_vectors(
                spark, options.vectors or f"{options.workflow}/image_vectors"
            )
            return PriceScoring(spark, output, pricer, vectors), listings()


def _build_image_store(spark: SparkSession, options: Options) -> PictureStore:
    return (
        PictureFolder(spark, options.pictures)
        if options.loose
        else PictureTable(spark, options.pictures)
    )


def _build_transport(spark: SparkSession, options: Options) -> Transport:
    if options.replies:
        return ReplayTransport(read_table(spark, options.replies, "recorded replies"))
    return HttpTransport(max_in_flight=options.max_in_flight)


def _build_encoder(spark: SparkSession, options: Options) -> Encoder:
    return (
        OnnxEncoder(storage.qualify_path(spark, options.model))
        if options.model
        else GridEncoder()
    )


def _build_training_settings(options: Options) -> TrainingSettings:
    return TrainingSettings(options.folds, options.seed, options.round_limit)


def _load_stop_words(spark: SparkSession, options: Options) -> Sequence[str]:
    if options.stop_words:
        return collect_stop_words(spark.read.text(options.stop_words).toDF("word"))
    return StopWordsRemover.loadDefaultStopWords("english")


def _show_scores(spark: SparkSession, folder: str) -> None:
    scores = read_csv(
        spark,
        f"{folder}/cv_scores",
        "model string, fold int, n_rows bigint, smape double",
    )
    scores.orderBy("model", "fold").show(MAX_DISPLAY_ROWS)
