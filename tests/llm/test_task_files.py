"""Test task storage settings with fake endpoints and credentials; no connections are made."""

from wickline.llm import task_files


def test_tasks_inherit_session_storage_config(spark, configure):
    configure(
        {
            "fs.s3a.endpoint": "general.invalid",
            "fs.s3a.bucket.corpus.endpoint": "own.invalid:9000",
            "fs.s3a.access.key": "made-up",
            "fs.s3a.secret.key": "also-made-up",
            "fs.s3a.connection.ssl.enabled": "false",
        }
    )
    assert task_files.resolve_storage(spark, "s3a://corpus/tokens").options == {
        "endpoint_override": "own.invalid:9000",
        "access_key": "made-up",
        "secret_key": "also-made-up",
        "scheme": "http",
    }
    storage = task_files.resolve_storage(spark, "s3a://other/tokens")
    assert (
        storage.is_reachable
        and storage.options["endpoint_override"] == "general.invalid"
    )
    assert not task_files.resolve_storage(spark, "unknown://host/tokens").is_reachable
