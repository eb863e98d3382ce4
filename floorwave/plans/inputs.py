"""Input loading and argument resolution shared by most jobs."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from floorwave.operators.cleaning import filter_by_network, filter_valid_samples
from floorwave.settings import NETWORK_ENV_VAR
from floorwave.sources.tables import read_table

log = logging.getLogger(__name__)


def load_samples(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Load the valid rows of the sample log, optionally filtered to one network."""
    return filter_by_network(
        filter_valid_samples(read_table(spark, data_dir, "survey_samples")), network
    )


def load_one_network(
    spark: SparkSession, data_dir: str, network: str | None
) -> DataFrame:
    """Load the valid samples for the given network, falling back to the default network."""
    return load_samples(
        spark, data_dir, resolve_required_name(network, NETWORK_ENV_VAR)
    )


def resolve_required_name(name: str | None, env_var: str) -> str:
    """Return ``name``, or the value of ``env_var`` if it is None. Raise if the result is missing or empty."""
    if resolved_name := resolve_optional_name(name, env_var):
        return resolved_name
    raise ValueError(
        f"This job needs the name of a network or access point: give it, or set {env_var}"
    )


def resolve_optional_name(
    name: str | None, env_var: str = NETWORK_ENV_VAR
) -> str | None:
    """Return ``name``, even if empty. If it is None, return the value of ``env_var``, if set."""
    return os.environ.get(env_var) if name is None else name


def has_samples(samples: DataFrame, output_description: str) -> bool:
    """Return whether there are any samples to write, logging a warning if there are none."""
    if samples.isEmpty():
        log.warning("No usable samples for %s; nothing is written", output_description)
        return False
    return True
