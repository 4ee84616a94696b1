import sys

from starprofile.cli import main

sys.exit(main())
