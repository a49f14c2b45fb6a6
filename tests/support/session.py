"""Helpers for creating, configuring and inspecting a local Spark session."""

import pickle
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

from inkstream.session import create_session


def local_session():
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = create_session("inkstream-tests", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def setting(spark, key, value):
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def fetched_bytes():
    """Record the pickled size in bytes of each result collected to the driver within this context."""
    sizes = []

    def track_result_size(action):
        def wrapper(df):
            sizes.append(len(pickle.dumps(result := action(df))))
            return result

        return wrapper

    with patch.multiple(
        DataFrame,
        collect=track_result_size(DataFrame.collect),
        toArrow=track_result_size(DataFrame.toArrow),
    ):
        yield sizes
