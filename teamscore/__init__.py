"""Score, audit and analyse archives of bridge team tournaments on Apache Spark."""
