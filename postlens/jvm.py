"""Small Java UDFs for operations that require the JVM's own libraries.

They are compiled at runtime with Janino, which Spark uses for code generation, and distributed to
executors as a JAR in the shared directory, so no build or install step is needed.
"""

import io
import threading
import zipfile
from importlib.resources.abc import Traversable

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_udf

from postlens.scale.scratch import share_application_file

_registration_lock = threading.Lock()


class JavaFunction:
    """Wrapper for a Java class in `source` that implements one of Spark's UDF interfaces."""

    def __init__(self, source: Traversable, return_type: str):
        self._name = source.name.removesuffix(".java")
        self._source = source
        self._returns = return_type
        self._by_application: dict[str, JavaObject] = {}

    def __call__(self, spark: SparkSession, *cols: Column | str) -> Column:
        """Apply the UDF to the given columns, registering it with the session on first use."""
        with _registration_lock:
            if not self._is_registered(spark):
                self._register(spark)
        return call_udf(self._name, *cols)

    def _is_registered(self, spark: SparkSession) -> bool:
        identifier = spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(
            self._name
        )
        return (
            spark._jsparkSession.sessionState()
            .functionRegistry()
            .functionExists(identifier)
        )

    def _register(self, spark: SparkSession) -> None:
        app_id = spark.sparkContext.applicationId
        if app_id not in self._by_application:
            self._by_application[app_id] = self._compile_and_ship(spark)
        return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
            self._returns
        )
        spark._jsparkSession.udf().register(
            self._name, self._by_application[app_id], return_type
        )

    def _compile_and_ship(self, spark: SparkSession) -> JavaObject:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(self._source.read_text(encoding="utf-8"))
        with zipfile.ZipFile(jar := io.BytesIO(), "w") as archive:
            for class_name, bytecode in compiler.getBytecodes().items():
                archive.writestr(f"{class_name}.class", bytes(bytecode))
        # Avoid session artifacts: a stream's copy is deleted when it ends, failing all later tasks.
        spark._jsc.addJar(
            share_application_file(spark, f"{self._name}.jar", jar.getvalue())
        )
        return compiler.getClassLoader().loadClass(self._name).newInstance()
