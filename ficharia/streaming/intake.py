"""Triage intake e-mails as they arrive.

Each micro-batch parses its messages, quarantines malformed ones, keeps the
earliest copy of each Message-ID, drops requests an earlier micro-batch
already handled, and triages the rest on their own (a request never waits
for another). Every output is written under ``batch_id=<n>`` with overwrite,
so a replayed micro-batch rewrites its own files and a restart neither loses
nor repeats replies or routed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.operators import intake as IN
from ficharia.operators import mailmerge as M


def _done_ids(spark: SparkSession, results: str, batch_id: int) -> DataFrame | None:
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(results)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return None
    done = spark.read.parquet(results)
    return done.filter(F.col("batch_id") < batch_id).select("request_id")


def triage_micro_batch(mail: DataFrame, batch_id: int, root: str,
                       keywords: list[tuple[int, str, str]], required: dict[str, str],
                       templates: dict[str, dict], session: SparkSession | None = None) -> None:
    """Triage one micro-batch of stored e-mails and write its outputs under its batch id.

    Once parsed, the mail is read and triaged by ``session`` (default: that of ``mail``).
    """
    spark = session or mail.sparkSession
    parsed = IN.parse_mail(mail)
    parsed.write.mode("overwrite").parquet(f"{root}/parsed/batch_id={batch_id}")
    parsed = spark.read.parquet(f"{root}/parsed/batch_id={batch_id}")
    IN.malformed_messages(parsed).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
    requests = IN.read_messages(parsed)
    done = _done_ids(spark, f"{root}/results", batch_id)
    if done is not None:
        requests = requests.join(done, "request_id", "left_anti")
    docs = IN.classify_documents(IN.kept_attachments(parsed, requests), keywords)
    checked = IN.check_completeness(requests, docs, list(required))
    routed = IN.route_documents(docs, checked)
    content = IN.kept_attachments(parsed, requests, with_content=True).select(
        "request_id", "attachment_no", "content")
    routed.join(content, ["request_id", "attachment_no"]).write.mode("overwrite") \
          .partitionBy("folder").parquet(f"{root}/routed/batch_id={batch_id}")
    replies = IN.customer_replies(checked, required, templates).withColumnRenamed("reply_sender", "sender")
    M.compose_messages(replies, with_attachment=False).write.mode("overwrite") \
     .parquet(f"{root}/outbox/batch_id={batch_id}")
    IN.triage_view(checked).write.mode("overwrite").parquet(f"{root}/results/batch_id={batch_id}")


def run_intake_stream(spark: SparkSession, mail: DataFrame, root: str,
                      keywords: list[tuple[int, str, str]], required: dict[str, str],
                      templates: dict[str, dict], available_now: bool = True):
    """Run triage over a streaming DataFrame ``(path, received_at, content)``."""
    # The stream's own session would plan every shuffle with all its partitions, however little mail came.
    def each(batch_df: DataFrame, batch_id: int) -> None:
        triage_micro_batch(batch_df, batch_id, root, keywords, required, templates, spark)

    writer = mail.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def triage_results(spark: SparkSession, root: str) -> DataFrame:
    """The triage rows written by every micro-batch so far."""
    return spark.read.parquet(f"{root}/results").drop("batch_id")
