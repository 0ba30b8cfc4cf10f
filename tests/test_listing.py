"""Tests that listing many small files does not launch one task per file."""

from fridaycast.session import checkpoint, get_target_parallelism
from fridaycast.sources.files import list_files

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_listing_parallelism_matches_cluster_unless_configured(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(LISTING_PARALLELISM_KEY)
    list_files(session, str(tmp_path), "snapshots")
    assert int(session.conf.get(LISTING_PARALLELISM_KEY)) == get_target_parallelism(
        session
    )
    session.conf.set(LISTING_PARALLELISM_KEY, 77)
    list_files(session, str(tmp_path), "snapshots")
    assert int(session.conf.get(LISTING_PARALLELISM_KEY)) == 77
