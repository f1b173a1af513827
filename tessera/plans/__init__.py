"""Jobs over a folder of Parquet tables.

Every public function here takes ``(spark, data_dir, ...)``, reads the tables it needs
from ``data_dir``, performs the job's writes (into ``out_dir``, by default a fresh folder
under the session's shared checkpoint folder) and returns the job's result DataFrame.
"""
