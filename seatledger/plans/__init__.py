"""Table dependencies and the jobs that build, audit and publish the tables."""
