"""Jobs that fit clustering models on raw files and update stored models."""

import hashlib
import logging
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import StructType

from pointlab.clustering import minibatch
from pointlab.clustering.assignment import assign
from pointlab.clustering.minibatch import Fit, FitSettings
from pointlab.clustering.model import (
    MOMENTS_SCHEMA,
    Model,
    get_centres,
    collect_model,
    load_model,
)
from pointlab.clustering.moments import (
    cluster_moments,
    merge_moments,
    summarise_clusters,
)
from pointlab.functions.geo import POSITION, Position, has_position, is_valid_position
from pointlab.functions.grid import Extent, extent_aggregates, padded_bounds
from pointlab.functions.metrics import great_circle, mahalanobis
from pointlab.operators.cleaning import rejection_reason
from pointlab.operators.outlines import compute_convex_hulls
from pointlab.operators.sampling import lot
from pointlab.sources.device_logs import parse_location_fields
from pointlab.sources.files import output_folder, write_table
from pointlab.sources.geojson import write_features
from pointlab.sources.histories import load_histories, write_history
from pointlab.sources.lines import read_lines, scan_lines
from pointlab.sources.points import parse_csv_points, parse_links, require_valid_points
from pointlab.sources.stored import AppendTable, UpsertTable
from pointlab.sources.tables import LINE_SCHEMA, SCHEMAS
from pointlab.workspace import (
    checkpointed,
    create_small_df,
    materialize_parquet_with_metrics,
)

log = logging.getLogger(__name__)

# Maps each file format to its parser and a predicate that checks whether a parsed line is a valid point.
FORMATS = {
    "points": (parse_csv_points, has_position),
    "links": (parse_links, has_position),
    "device_logs": (parse_location_fields, lambda: rejection_reason().isNull()),
}
# Distance reported as the score for each metric. Fitting itself only compares squared distances.
SCORES = {"mahalanobis": mahalanobis, "great_circle": great_circle}
STATE_SCHEMA = f"iteration INT, {MOMENTS_SCHEMA}"
LABELLED_SCHEMA = (
    f"{LINE_SCHEMA}, latitude DOUBLE, longitude DOUBLE, label INT, score DOUBLE"
)
# History bounds are stored as 32-bit integers.
MAX_BOUND = 2**31 - 1


class FitInput(NamedTuple):
    """Parsed points ready for fitting with `settings`, along with the number of skipped lines."""

    settings: FitSettings
    points: DataFrame
    n_points: int
    n_skipped: int
    extent: Extent

    def start(self) -> Fit:
        """Initialise a fit from a deterministic sample, without running any steps."""
        sample_rows = (
            self.points.orderBy("lot", "point_id")
            .select(POSITION)
            .take(self.settings.sample_size)
        )
        return Fit.start(
            self.settings, self.n_points, [Position(*row) for row in sample_rows]
        )

    def fit(self) -> Fit:
        """Run the fit to completion and return it."""
        fit = self.start()
        minibatch.run_fits(self.points, [fit])
        return fit


def read_fit_input(
    spark: SparkSession,
    path: str,
    settings: FitSettings = FitSettings(),
    *,
    file_format: str = "points",
    strict: bool = False,
) -> FitInput:
    """Parse files in one of the `FORMATS` into a narrow table in the shared folder, collecting metrics in one pass.

    The initial sample is keyed on line text because file lines have no stable id. With `strict`, any line
    that is not a valid point raises an error.
    """
    parse, is_point = FORMATS[file_format]
    parsed = parse(scan_lines(spark, path, ordered=True))
    point = struct(
        "file_name",
        col("line_order").alias("point_id"),
        lot("line_text", settings.seed),
        *POSITION,
    )
    metrics = count("*"), count("point"), *extent_aggregates("point.")
    lines = parsed.select(when(is_point(), point).alias("point"))
    lines, (n_lines, n_points, *extent) = materialize_parquet_with_metrics(
        lines, "fit-points", *metrics
    )
    n_skipped = n_lines - n_points
    if strict and n_skipped:
        require_valid_points(parsed, is_point())
    log.info("Read %d points and skipped %d lines", n_points, n_skipped)
    return FitInput(
        settings,
        lines.select("point.*").filter(has_position()),
        n_points,
        n_skipped,
        Extent(*extent),
    )


def fit_files(
    spark: SparkSession,
    input_path: str,
    *,
    settings: FitSettings = FitSettings(),
    file_format: str = "points",
    strict: bool = False,
) -> DataFrame:
    """Fit clusters to point files, link files or device logs, and return the final centres."""
    return (
        read_fit_input(
            spark, input_path, settings, file_format=file_format, strict=strict
        )
        .fit()
        .result(spark)
    )


def fit_with_history(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    settings: FitSettings = FitSettings(),
    file_format: str = "points",
    strict: bool = False,
    include_final: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Fit clusters and save every iteration, with the map bounds, as a JSON history.

    The final state of a converged fit is nearly identical to the previous one, so it is omitted unless
    `include_final` is set.
    """
    fit_input = read_fit_input(
        spark, input_path, settings, file_format=file_format, strict=strict
    )
    if any(abs(bound or 0) >= MAX_BOUND for bound in fit_input.extent):
        raise ValueError(
            f"The points reach too far for the whole-degree bounds of a history: {fit_input.extent}."
        )
    fit = fit_input.fit()
    n_recorded = fit.n_steps if fit.converged and not include_final else fit.n_steps + 1
    summaries = summarise_clusters(
        fit.history(spark, range(n_recorded)), ["iteration", "label"]
    )
    write_history(
        summaries.select("*", *padded_bounds(fit_input.extent)),
        output_path,
        overwrite=overwrite,
    )
    return load_histories(spark, output_path).drop("run_id")


def fit_resumably(
    spark: SparkSession,
    input_path: str,
    state_path: str,
    *,
    settings: FitSettings = FitSettings(),
    file_format: str = "points",
    strict: bool = False,
) -> DataFrame:
    """Fit clusters, saving the state after every step. Rerun on the same input to resume."""
    fit_input = read_fit_input(
        spark, input_path, settings, file_format=file_format, strict=strict
    )
    table = AppendTable(spark, state_path, STATE_SCHEMA)
    fingerprint = repr(
        (fit_input.n_points, fit_input.extent, replace(settings, max_steps=None))
    )
    fit_id = hashlib.sha256(fingerprint.encode()).hexdigest()[:12]

    def save_state(fit: Fit) -> None:
        table.append(
            f"{fit_id}-iteration-{fit.n_steps}",
            fit.history(spark, [fit.n_steps]).coalesce(1),
        )

    if not table.loads:
        save_state(fit_input.start())
    if not table.loads[0].startswith(fit_id):
        raise ValueError(
            f"{state_path} holds the states of a fit with other points or settings."
        )
    # Read only the last two states, which are enough to check convergence.
    states = [collect_model(table.read([load_id])) for load_id in table.loads[-2:]]
    resumed_fit = Fit(
        settings,
        fit_input.n_points,
        states,
        first_iteration=len(table.loads) - len(states),
    )
    minibatch.run_fits(fit_input.points, [resumed_fit], after_step=save_state)
    return table.read()


def fit_and_label(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    settings: FitSettings = FitSettings(),
    file_format: str = "points",
    model_name: str = "fitted",
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Fit clusters, save the model, and write each point's input line partitioned by cluster label.

    `<output_path>/model` is a model table with the fit's final moments. All points, including those not in
    any mini-batch, are labelled with the saved model and written to `<output_path>/lines/label=<n>`.
    Lines without a valid point are skipped, and their count is logged.
    """
    parse, is_point = FORMATS[file_format]
    columns = StructType.fromDDL(LABELLED_SCHEMA).names
    with output_folder(spark, output_path, overwrite=overwrite) as folder:
        fit = read_fit_input(
            spark, input_path, settings, file_format=file_format, strict=strict
        ).fit()
        clusters = create_small_df(
            spark,
            [(model_name, *cluster) for cluster in fit.model],
            SCHEMAS["cluster_models"],
        )
        saved_model = load_model(
            write_table(clusters.coalesce(1), f"{folder}/model"), model_name
        )
        points = parse(read_lines(spark, input_path)).filter(is_point())
        labelled = assign(points, get_centres(saved_model), SCORES[settings.metric])
        labelled.select(columns).write.partitionBy("label").parquet(f"{folder}/lines")
    return (
        spark.read.schema(LABELLED_SCHEMA)
        .parquet(f"{output_path}/lines")
        .select(columns)
    )


def outline_files(
    spark: SparkSession,
    input_path: str,
    models_path: str,
    output_path: str,
    *,
    file_format: str = "points",
    model_name: str = "fitted",
    overwrite: bool = False,
) -> DataFrame:
    """Assign points with valid coordinates to a saved model's clusters and export their convex hulls as GeoJSON."""
    parse, is_point = FORMATS[file_format]
    model = load_model(
        spark.read.schema(SCHEMAS["cluster_models"]).parquet(models_path), model_name
    )
    points = parse(scan_lines(spark, input_path)).filter(
        is_point() & is_valid_position()
    )
    return export_outlines(points, model, output_path, overwrite=overwrite)


def export_outlines(
    points: DataFrame, model: Model, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Return `compute_convex_hulls` for the non-empty clusters and write the result as a GeoJSON feature collection."""
    hulls = checkpointed(
        compute_convex_hulls(assign(points.select(POSITION), get_centres(model)))
    )
    write_features(
        hulls, output_path, "outline", ["label", "n_points"], overwrite=overwrite
    )
    return hulls


def export_by_cluster(
    points: DataFrame, model: Model, output_path: str, *, overwrite: bool = False
) -> DataFrame:
    """Write points with their `label` and `score`, partitioned by label."""
    return write_table(
        assign(points, get_centres(model)),
        output_path,
        partition_by=["label"],
        overwrite=overwrite,
    )


def open_model_table(models: DataFrame, path: str) -> UpsertTable:
    """Open the writable model table at `path`, initialising it from `models` on first use."""
    merge_fn = partial(merge_moments, keys=["model_name", "label"])
    table = UpsertTable(models.sparkSession, path, SCHEMAS["cluster_models"], merge_fn)
    table.merge("initial", models)
    return table


def update_model_with_batch(
    table: UpsertTable, model_name: str, points: DataFrame, batch_id: str
) -> None:
    """Merge a batch of points into a stored model's clusters. Idempotent per model and `batch_id`."""
    labelled = assign(points, get_centres(load_model(table.read(), model_name)))
    batch_moments = cluster_moments(labelled).withColumn("model_name", lit(model_name))
    table.merge(f"{model_name}/{batch_id}", batch_moments)
