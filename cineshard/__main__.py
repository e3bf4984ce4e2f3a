from cineshard.cli import main

main()
