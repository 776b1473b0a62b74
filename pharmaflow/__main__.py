import sys

from pharmaflow.cli import main

sys.exit(main())
