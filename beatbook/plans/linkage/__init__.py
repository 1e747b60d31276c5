"""Record linkage jobs that identify related reports."""
