"""The mart object, the reports over it and the jobs that build and publish it."""
