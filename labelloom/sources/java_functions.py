"""Java UDFs for work that needs the JVM's image readers or Hadoop file systems.

Each UDF is a single source file next to this module. It is compiled on first use by Janino, which ships with Spark, so
there is nothing to build or install. Janino does not support generics or lambdas.
"""

import io
import threading
import zipfile
from collections.abc import Callable
from functools import cache, partial
from importlib.resources import files

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from labelloom.session import make_temp_path
from labelloom.sources.storage import Folder

_registration_lock = threading.Lock()
_distributed_jars: set[tuple[str, str]] = set()


def register_java_udf(
    spark: SparkSession,
    source: str,
    return_type: str,
    opens_files: bool = False,
    in_row_order: bool = False,
) -> Callable[..., Column]:
    """Register the class in `<source>.java` as a UDF of DDL type `return_type` and return it as a column function.

    Set `opens_files` to pass the session's current file system configuration and credentials to the UDF. Set
    `in_row_order` for a stateful UDF that tracks the previous row; it is evaluated exactly once per row, at the point
    where it appears in the query plan.
    """
    udf_name = f"labelloom_{source.lower()}"
    java_session = spark._jsparkSession
    with _registration_lock:
        if opens_files or not spark.catalog.functionExists(udf_name):
            compiler = _get_compiler(spark.sparkContext._gateway, source)
            if (
                key := (spark.sparkContext.applicationId, source)
            ) not in _distributed_jars:
                _distribute_jar(spark, compiler)
                _distributed_jars.add(key)
            java_udf = (
                compiler.getClassLoader().loadClass(f"labelloom.{source}").newInstance()
            )
            if opens_files:
                serializable_conf_cls = getattr(
                    spark._jvm, "org.apache.spark.util.SerializableConfiguration"
                )
                java_udf.configure(
                    serializable_conf_cls(java_session.sessionState().newHadoopConf())
                )
            java_return_type = java_session.parseDataType(
                DataType.fromDDL(return_type).json()
            )
            if in_row_order:
                java_session.udf().register(
                    udf_name, java_udf.inRowOrder(java_return_type)
                )
            else:
                java_session.udf().register(udf_name, java_udf, java_return_type)
    return partial(F.call_function, udf_name)


@cache
def _get_compiler(gateway, source: str):
    """Compile `source` and return the compiler.

    Cached per JVM because Py4J caches methods by class name and would mix up two builds of the same class.
    """
    compiler = getattr(gateway.jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(files(__package__).joinpath(f"{source}.java").read_text())
    return compiler


def _distribute_jar(spark: SparkSession, compiler) -> None:
    jar_buffer = io.BytesIO()
    folder = Folder(spark, make_temp_path(spark, "function"))
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for name, bytecode in compiler.getBytecodes().items():
            jar.writestr(name.replace(".", "/") + ".class", bytecode)
    name = folder.path.rpartition("/")[2] + ".jar"
    folder.write_file(name, jar_buffer.getvalue())
    spark._jsc.addJar(f"{folder.uri}/{name}")
