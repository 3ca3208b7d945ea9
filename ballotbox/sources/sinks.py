"""Writers: message folders or topics, and per-batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Append messages (``value``, optional ``key``) to a folder or, with
    ``fmt="kafka"``, to the topic ``target`` (``options`` carry the brokers)."""
    if fmt == "kafka":
        (messages.write.format("kafka").options(**(options or {}))
         .option("topic", target).save())
    else:
        messages.write.mode("append").format(fmt).options(**(options or {})).save(target)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def overwrite_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of
    the same batch, so a replayed batch leaves no duplicate rows."""
    path = batch_dir(root, batch_id)
    df.write.mode("overwrite").format(fmt).save(path)
    return path
