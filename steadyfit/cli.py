"""The command line: fit a file or table, generate sample files, or run any job."""

import argparse
import inspect
import time
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from steadyfit import api
from steadyfit.catalog import get_all_jobs
from steadyfit.operators.consensus import first_best_draw
from steadyfit.operators.draws import Search
from steadyfit.operators.line_fit import FitRules, fit_with_segment, with_segment
from steadyfit.operators.synthetic import SPEC_DEFAULTS
from steadyfit.session import build_session
from steadyfit.settings import CUTOFF, ITERATIONS, SEED, validate_fit_settings
from steadyfit.sources.commits import publish
from steadyfit.sources.workspace import scratch_scope

_VARIANTS = {
    "zipped": "pairs from two shuffled samples",
    "accumulate": "the same, but a line drawn m times is charged m times",
    "replacement": "pairs drawn with replacement, which suits few points",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return args.command(args)
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="steadyfit", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True)

    fit = subparsers.add_parser("fit", help="fit one line to all the points at a path")
    fit.add_argument(
        "input", help="a point file, a folder of them, or a .parquet table"
    )
    fit.add_argument("--iterations", type=int, default=ITERATIONS, help="pairs to draw")
    fit.add_argument(
        "--cutoff", type=float, default=CUTOFF, help="cap on one point's loss"
    )
    fit.add_argument("--seed", type=int, default=SEED)
    fit.add_argument(
        "--variant",
        choices=_VARIANTS,
        default="zipped",
        help="; ".join(
            f"{name}: {description}" for name, description in _VARIANTS.items()
        ),
    )
    fit.add_argument(
        "--show-pairs", action="store_true", help="print the first pairs drawn"
    )
    fit.add_argument(
        "--plot", type=Path, metavar="FILE", help="save a chart of the fit as SVG"
    )
    fit.set_defaults(command=_fit)

    generate = subparsers.add_parser(
        "generate", help="write points around a random line"
    )
    generate.add_argument("out_dir")
    generate.add_argument("--samples", type=int, default=SPEC_DEFAULTS["n_samples"])
    generate.add_argument("--outliers", type=int, default=SPEC_DEFAULTS["n_outliers"])
    generate.add_argument("--intercept", type=float, default=SPEC_DEFAULTS["b"])
    generate.add_argument("--seed", type=int, default=SEED)
    generate.set_defaults(command=_generate)

    run = subparsers.add_parser("run", help="run a job on a folder of tables")
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="see the command `jobs`"
    )
    run.add_argument("data_dir")
    run.add_argument("--out-dir", help="where the job's tables and its `result` go")
    run.add_argument("--iterations", type=int)
    run.add_argument("--cutoff", type=float)
    run.add_argument("--seed", type=int)
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _fit(args: argparse.Namespace) -> int:
    validate_fit_settings(args.iterations, args.cutoff)
    if args.show_pairs and args.variant == "replacement":
        raise ValueError(
            "--show-pairs shows zipped pairs, which that variant does not draw"
        )
    spark = _get_or_create_session(args)
    start_time = time.perf_counter()
    with scratch_scope(spark), api.loaded_points(spark, args.input) as points:
        if args.show_pairs:
            for pair in api.preview_pairs(points, args.iterations, args.seed):
                print(
                    f"pair {pair.slot}: ({pair.x1}, {pair.y1}) and ({pair.x2}, {pair.y2})"
                )
        fit = _fit_variant(points, args).first()
        if fit is None:
            print("no usable points")
            return 1
        print(f"points:  {fit.n_rows}, of which {fit.n_usable} usable")
        if "n_drawn" in fit:
            print(f"tried:   {fit.n_drawn} lines, of which {fit.n_distinct} different")
        print(f"line:    y = {fit.a} * x + {fit.b}")
        print(f"score:   {fit.total_score}")
        print(
            f"segment: ({fit.x_min}, {fit.y_at_min}) to ({fit.x_max}, {fit.y_at_max})"
        )
        print(f"elapsed: {time.perf_counter() - start_time:.2f} s")
        if args.plot:
            args.plot.write_text(api.draw_chart(points, api.Line(a=fit.a, b=fit.b)))
    return 0


def _fit_variant(points: DataFrame, args: argparse.Namespace) -> DataFrame:
    options = args.iterations, args.cutoff, args.seed
    if args.variant == "replacement":
        fit = first_best_draw(points, keys=(), search=Search(*options))
        return with_segment(fit, points, keys=())
    rules = FitRules(charge_repeats=args.variant == "accumulate")
    return fit_with_segment(points, *options, rules=rules)


def _generate(args: argparse.Namespace) -> int:
    options = args.samples, args.outliers, args.intercept, args.out_dir, args.seed
    _, line = api.generate_samples(_get_or_create_session(args), *options)
    print(f"wrote {args.samples} points around y = {line['a']} * x + {line['b']}")
    return 0


def _run(args: argparse.Namespace) -> int:
    job = get_all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        name: getattr(args, name) for name in ("iterations", "cutoff", "seed")
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := sorted(set(options) - set(job_params)):
        raise ValueError(f"{args.job} takes no {' or '.join(unsupported)}")
    validate_fit_settings(
        options.get("iterations", ITERATIONS), options.get("cutoff", CUTOFF)
    )
    if "out_dir" in job_params:
        options["out_dir"] = args.out_dir
    spark = _get_or_create_session(args)
    with scratch_scope(spark):
        result = job(spark, args.data_dir, **options)
        if args.out_dir:
            result = publish(result, f"{args.out_dir}/result")
        result.show(truncate=False)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in get_all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0
