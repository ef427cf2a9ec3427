"""Where data comes from and goes to: raw table schemas, the feed's XML, remote
transports, the raw zone of files and relational databases over JDBC."""
