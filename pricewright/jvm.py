"""Compile and load the package's Java helper classes.

Classes are compiled on first use with the Janino compiler bundled with Spark, so the package needs no build step.
"""

import io
import threading
import zipfile
from functools import cache
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from pricewright.execution import make_scratch_path
from pricewright.sources import storage

_compile_lock = threading.Lock()


def new_instance(spark: SparkSession, package: str, name: str) -> JavaObject:
    """Instantiate the class defined in `<name>.java` in a Python `package`, and make it loadable on executors."""
    with _compile_lock:
        return _load_class(spark, package, name).newInstance()


@cache
def _load_class(spark: SparkSession, package: str, name: str) -> JavaObject:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(package).joinpath(f"{name}.java").read_text())
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    jar_path = f"{make_scratch_path(spark, name)}.jar"
    storage.write_bytes(spark, jar_path, jar_buffer.getvalue())
    # Also add the JAR to the SparkContext: non-SQL jobs, such as MLlib's, do not see session-scoped JARs.
    spark._jsc.addJar(storage.qualify_path(spark, jar_path))
    spark.sql(f"ADD JAR '{storage.qualify_path(spark, jar_path)}'")
    return (
        spark._jsparkSession.sharedState()
        .jarClassLoader()
        .loadClass(f"pricewright.{name}")
    )
