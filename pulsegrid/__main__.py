import sys

from pulsegrid.cli import main

sys.exit(main())
