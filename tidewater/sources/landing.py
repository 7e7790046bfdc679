"""Land archive files unchanged in the raw zone, moving the bytes on executors.

Each manifest row is one transfer. Transfers run inside ``mapInPandas`` tasks spread over the
cluster; every file is streamed to a temporary name next to its target and renamed into place
only when complete, so a failed or retried task never leaves a partial file and a rerun replaces
rather than appends. The status rows are written once to a Parquet path and read back, so
repeated actions on the result never repeat the transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import pin_utc, ship_package

STATUS_SCHEMA = "hour_start timestamp, raw_path string, status string, bytes bigint"


def object_store_options(spark: SparkSession) -> dict[str, object]:
    """PyArrow's S3 arguments, taken from the ``fs.s3a`` settings with which Spark itself reaches the store."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    scheme, _, host = (conf.get("fs.s3a.endpoint") or "").rpartition("://")
    secure = conf.get("fs.s3a.connection.ssl.enabled") != "false"
    options = {
        "access_key": conf.get("fs.s3a.access.key"),
        "secret_key": conf.get("fs.s3a.secret.key"),
        "session_token": conf.get("fs.s3a.session.token"),
        "region": conf.get("fs.s3a.endpoint.region"),
        "endpoint_override": host.rstrip("/"),
        "scheme": scheme or ("https" if secure else "http"),
        "force_virtual_addressing": bool(host) and conf.get("fs.s3a.path.style.access") != "true",
    }
    return {name: value for name, value in options.items() if value}


def filesystem_for(uri: str, store: dict[str, object]):
    """The PyArrow file system of ``uri`` and the path in it; an unknown scheme is an error."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    if uri.startswith(("s3://", "s3a://", "s3n://")):
        return pafs.S3FileSystem(**store), uri.split("://", 1)[1]
    return pafs.FileSystem.from_uri(uri)


def make_transfer(
    dest_root: str,
    landed_status: str = "landed",
    failed_status: str = "failed",
    chunk: int = 8 << 20,
    store: dict[str, object] | None = None,
):
    """The per-partition transfer function for ``mapInPandas``.

    Streams are opened with ``compression=None``: the bytes are copied as they are, never
    decompressed or recompressed on the way. ``store`` holds the arguments of
    :func:`object_store_options`.
    """
    root = dest_root.rstrip("/")
    store = store or {}

    def open_source(uri: str):
        if uri.startswith("http://") or uri.startswith("https://"):
            import urllib.request

            return urllib.request.urlopen(uri, timeout=120)
        filesystem, path = filesystem_for(uri, store)
        return filesystem.open_input_stream(path, compression=None)

    def copy(source_uri: str, dest_uri: str) -> int:
        import uuid

        filesystem, dest = filesystem_for(dest_uri, store)
        parent = dest.rsplit("/", 1)[0]
        filesystem.create_dir(parent, recursive=True)
        tmp = f"{parent}/.landing-{uuid.uuid4().hex}.tmp"
        size = 0
        try:
            with open_source(source_uri) as src, filesystem.open_output_stream(tmp, compression=None) as out:
                while True:
                    block = src.read(chunk)
                    if not block:
                        break
                    out.write(block)
                    size += len(block)
                announced = getattr(src, "headers", {}).get("Content-Length")
            if announced is not None and int(announced) != size:
                raise OSError(f"{source_uri} ended after {size} of {announced} bytes")
            filesystem.move(tmp, dest)
        except BaseException:
            try:
                filesystem.delete_file(tmp)
            except OSError:
                pass
            raise
        return size

    def transfer(batches):
        import pandas as pd

        for pdf in batches:
            statuses, sizes = [], []
            for src, rel in zip(pdf["source_uri"], pdf["raw_path"]):
                for attempt in range(3):
                    try:
                        sizes.append(copy(src, f"{root}/{rel}"))
                        statuses.append(landed_status)
                        break
                    except OSError as error:
                        # Only an hour that does not exist is reported; any other trouble is retried, then stops the job.
                        if isinstance(error, FileNotFoundError) or getattr(error, "code", None) in (404, 410):
                            sizes.append(0)
                            statuses.append(failed_status)
                            break
                        if attempt == 2:
                            raise
            yield pd.DataFrame({"hour_start": pdf["hour_start"], "raw_path": pdf["raw_path"], "status": statuses, "bytes": sizes})

    return transfer


def land_archives(
    spark: SparkSession,
    manifest: DataFrame,
    dest_root: str,
    status_path: str,
    failed_status: str = "failed",
    landed_status: str = "landed",
) -> DataFrame:
    """Land every manifest hour's source file at ``dest_root/raw_path``; one status row per hour.

    ``status`` is ``landed_status`` with the landed size in ``bytes``, or ``failed_status`` with 0
    when the source does not exist. Other errors end the job after three attempts, and a destination of
    an unknown scheme before any task starts. Returns the status rows read back from ``status_path``.
    """
    pin_utc(spark)
    store = object_store_options(spark)
    filesystem_for(dest_root, store)
    ship_package(spark)
    rows = manifest.select("hour_start", "raw_path", "source_uri")
    # Never more tasks than transfers; a manifest has one row per hour, so counting it is cheap.
    n = max(1, min(rows.count(), spark.sparkContext.defaultParallelism * 4))
    spread = rows.repartition(n)
    transfer = make_transfer(dest_root, landed_status, failed_status, store=store)
    spread.mapInPandas(transfer, STATUS_SCHEMA).write.mode("errorifexists").parquet(status_path)
    return spark.read.parquet(status_path)
