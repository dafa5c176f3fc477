"""Link property sales to energy certificates by address and publish prices per square metre, on Spark."""
