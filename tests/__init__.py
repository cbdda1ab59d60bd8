import os

# Limit NumPy to one thread, as in a Spark task, to avoid CPU contention with the JVM.
os.environ.setdefault("OMP_NUM_THREADS", "1")
