"""JSON texts that are not exactly one object. All of them are made up for the test."""

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from arenalog.functions import is_json_object, parse_object

FIELDS = StructType([StructField("name", StringType()), StructField("size", DoubleType())])


@pytest.mark.parametrize("text, is_object, values", [
    ('{"name":"a","size":1.5}', True, ("a", 1.5)),
    (' {"name":"a","size":2} ', True, ("a", 2.0)),
    ('{"name":"a","size":"NaN"}', True, ("a", None)),
    ('{"size":"7","name":"a","more":{"size":3}}', True, ("a", None)),
    ('{}', True, (None, None)),
    ('{"name":"a","size":1} junk', False, (None, None)),
    ('{"name":"a","size":1}}', False, (None, None)),
    ('{"name":"a","size":1},"more":1', False, (None, None)),
    ('{"name":"a","size":1}}] junk', False, (None, None)),
    ('{"name":"a"},{"name":"b"}', False, (None, None)),
    ('{"name":"a"', False, (None, None)),
    ('[{"name":"a"}]', False, (None, None)),
    ('null', False, (None, None)),
    ('', False, (None, None)),
    (None, False, (None, None)),
])
def test_only_whole_objects_are_parsed(spark, text, is_object, values):
    row = (spark.createDataFrame([(text,)], "t string")
           .select(is_json_object("t").alias("is_object"), parse_object("t", FIELDS).alias("p"))
           .select("is_object", "p.*").first())
    assert tuple(row) == (is_object, *values)
