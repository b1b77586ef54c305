"""Command-line interface with one subcommand per job."""

import argparse
import dataclasses
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pointlab.clustering.minibatch import METRICS, SEED_MOMENTS, FitSettings
from pointlab.functions.grid import Extent
from pointlab.plans import (
    clustering,
    device_etl,
    histories,
    maps,
    pan_zoom,
    point_files,
    store_searches,
    text,
    typed_tables,
)
from pointlab.session import build_session
from pointlab.sources.files import write_table
from pointlab.sources.history_archive import LAYOUTS
from pointlab.streaming.archiving import archive_new_histories
from pointlab.streaming.cleaning import clean_new_logs
from pointlab.streaming.storing import ingest_new_logs

JOBS: dict[str, Callable[..., DataFrame]] = {
    "clean-logs": device_etl.clean_device_logs,
    "load-logs": device_etl.load_device_logs,
    "load-new-logs": device_etl.load_new_device_logs,
    "quarantine-logs": device_etl.quarantine_device_logs,
    "stream-logs": clean_new_logs,
    "fit": clustering.fit_files,
    "fit-history": clustering.fit_with_history,
    "fit-resumable": clustering.fit_resumably,
    "fit-label": clustering.fit_and_label,
    "outline": clustering.outline_files,
    "load-histories": histories.load_history_files,
    "repair-histories": histories.repair_history_files,
    "archive-histories": histories.archive_history_files,
    "extend-archive": histories.extend_history_archive,
    "stream-histories": archive_new_histories,
    "compact-archive": histories.compact_history_archive,
    "load-archive": histories.load_history_archive,
    "verify-archive": histories.verify_history_archive,
    "salvage-archive": histories.salvage_history_archive,
    "restore-history": histories.restore_history,
    "map-points": maps.map_point_files,
    "map-links": maps.map_link_files,
    "map-devices": maps.map_device_logs,
    "map-viewports": maps.map_viewports,
    "build-store": pan_zoom.build_point_store,
    "extend-store": pan_zoom.extend_point_store,
    "compact-store": pan_zoom.compact_point_store,
    "map-store": pan_zoom.map_stored_viewports,
    "extract-store": pan_zoom.extract_stored_window,
    "count-store": pan_zoom.count_stored_viewports,
    "search-store": pan_zoom.search_point_store,
    "catchments": store_searches.count_around_places,
    "nearest-stored": store_searches.find_nearest_to_places,
    "stream-store": ingest_new_logs,
    "draw-map": maps.draw_map,
    "validate-points": point_files.validate_point_files,
    "load-catalog": point_files.load_point_catalog,
    "convert": point_files.convert_space_files,
    "infer-schemas": point_files.infer_space_file_schemas,
    "load-typed": point_files.load_space_files,
    "typed-tables": typed_tables.convert_to_typed_tables,
    "count-words": text.count_words_in_files,
    "count-lines": text.count_lines_in_files,
    "preview": text.preview_text_files,
}

_CHOICES = {
    "file_format": clustering.FORMATS,
    "layout": LAYOUTS,
    "metric": METRICS,
    "seed_moments": SEED_MOMENTS,
    "source": maps.SOURCE_READERS,
}
_FIT_OPTIONS = {field.name: field.default for field in dataclasses.fields(FitSettings)}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query, such as `maps.density_hotspots`, on a directory of the standard tables."""
    module_name, _, function_name = name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"pointlab.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise ValueError(
            f"There is no query {name!r}; docs/queries.md lists them."
        ) from error
    return query(spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping each job's paths to positional arguments and its keyword arguments to options."""
    parser = argparse.ArgumentParser(
        prog="pointlab", description="Location analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (JOBS | {"query": run_query}).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.name.endswith("_path"):
                subparser.add_argument(parameter.name, nargs="?")
            elif isinstance(parameter.default, FitSettings):
                for option, default in _FIT_OPTIONS.items():
                    _add_option(subparser, option, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    save_path = arguments.pop("save")
    if _FIT_OPTIONS.keys() <= arguments.keys():
        arguments["settings"] = FitSettings(
            **{name: arguments.pop(name) for name in _FIT_OPTIONS}
        )
    if arguments.get("window"):
        arguments["window"] = Extent(*arguments["window"])
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("pointlab").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **arguments)
        if save_path:
            write_table(
                result_df, save_path, overwrite=arguments.get("overwrite", False)
            )
        else:
            result_df.show(truncate=False)
    except (FileExistsError, ValueError) as error:
        raise SystemExit(f"pointlab: {error}") from error


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif name == "window":
        parser.add_argument(
            flag, type=float, nargs=4, metavar=("WEST", "EAST", "SOUTH", "NORTH")
        )
    else:
        arg_type = int if default is None else type(default)
        parser.add_argument(
            flag,
            type=arg_type,
            default=default,
            choices=_CHOICES.get(name),
            help="default: %(default)s",
        )
