"""Cold-chain weather exposure grading and reporting on Apache Spark."""
