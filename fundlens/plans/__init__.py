"""Star-schema build, warehouse reports and the multi-step runs that write outputs."""
