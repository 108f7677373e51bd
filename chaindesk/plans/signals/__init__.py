"""Jobs that run the strategies and report on their inputs."""
