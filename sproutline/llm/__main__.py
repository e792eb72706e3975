"""CLI for the corpus queries: ``python -m sproutline.llm corpus <command> --data-dir ...``."""

from sproutline import cli
from sproutline.llm import queries

if __name__ == "__main__":
    cli.main(parser=cli.make_parser({"corpus": (queries,)}, "Training data on Spark."))
